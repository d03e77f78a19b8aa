"""DuckDB reference SQL for the expected results of the data quality queries."""

from barflow.sql import (
    BAR_COLUMNS,
    DEDUPLICATED_BATCH,
    HISTORY,
    KEY,
    PERIOD_KEY,
    REFRESH,
    SERIES_WINDOW,
    STORED_COLUMNS,
    STORED_FEATURES,
    UTC_DAY,
    YEAR_AND_MONTH,
    file_checksums_sql,
    parse_timestamp_sql,
)

BAR_QUALITY_REPORT = """
SELECT source_file, count(*) AS row_count, count(*) FILTER (null_key) AS null_keys,
    count(*) FILTER (missing) AS missing_values, count(*) FILTER (bad_price) AS bad_prices,
    count(*) FILTER (bad_range) AS bad_ranges, count(*) FILTER (volume < 0) AS negative_volumes,
    count(*) FILTER (NOT (null_key OR missing OR bad_price OR bad_range OR volume < 0))
        AS clean_rows
FROM (
    SELECT source_file, volume, [open, high, low, close] AS prices,
        date IS NULL OR ticker IS NULL AS null_key,
        list_count(prices) < 4 OR volume IS NULL AS missing,
        len([price FOR price IN prices IF price <= 0 OR NOT isfinite(price)]) > 0 AS bad_price,
        len([price FOR price IN prices IF isfinite(price)]) = 4
            AND (least(open, close) < low OR greatest(open, close) > high) AS bad_range
    FROM incoming_bars)
GROUP BY source_file
"""

DEDUPLICATE_BARS = f"""
SELECT {STORED_COLUMNS}, arrived_at, deliveries FROM {DEDUPLICATED_BATCH}
JOIN (SELECT {KEY}, count(*) AS deliveries FROM incoming_bars GROUP BY ALL) USING ({KEY})
"""

CONSTRAINT_VIOLATIONS = f"""
WITH keys AS (SELECT {KEY}, count(*) AS row_count FROM incoming_bars GROUP BY ALL)
SELECT {KEY}, 'null_key' AS reason, row_count FROM keys WHERE date IS NULL OR ticker IS NULL
UNION ALL
SELECT {KEY}, 'repeated_in_batch', row_count FROM keys
WHERE date IS NOT NULL AND ticker IS NOT NULL AND row_count > 1
UNION ALL
SELECT {KEY}, 'already_stored', row_count FROM keys SEMI JOIN stored_bars USING ({KEY})
"""

DELIVERY_LATENESS = f"""
SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, count(*) AS bar_count,
    count(*) FILTER (delay > 1) AS over_1d, count(*) FILTER (delay > 7) AS over_7d,
    count(*) FILTER (delay > 31) AS over_31d, count(*) FILTER (delay > 366) AS over_366d,
    max(delay) AS max_delay_days
FROM (
    SELECT arrived_at, (epoch_us(arrived_at) - epoch_us(date)) / 86400e6 AS delay
    FROM incoming_bars WHERE date IS NOT NULL AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY arrived_at) = 1)
GROUP BY ALL
"""

UNKNOWN_TICKERS = """
SELECT ticker, count(*) AS row_count, (
    SELECT if(count(DISTINCT known.ticker) = 1, min(known.ticker), NULL) FROM stored_bars AS known
    WHERE upper(trim(known.ticker, ' ')) = upper(trim(incoming_bars.ticker, ' '))
) AS likely_ticker
FROM incoming_bars WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stored_bars)
GROUP BY ticker
"""

CROSS_FILE_DUPLICATES = """
SELECT ticker, date, count(*) AS file_count, min(source_file) AS first_file,
    max(source_file) AS last_file, min(close) FILTER (isfinite(close)) AS min_close,
    max(close) FILTER (isfinite(close)) AS max_close,
    count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
FROM stored_bars GROUP BY ticker, date HAVING file_count > 1
"""

SERIES_GAPS = f"""
WITH market AS (SELECT DISTINCT {UTC_DAY} AS day FROM stored_bars)
SELECT *, (
    SELECT count(*) FROM market
    WHERE day > timezone('UTC', gap_start)::DATE AND day < timezone('UTC', gap_end)::DATE
) AS missed_market_days
FROM (SELECT ticker, lag(date) OVER series AS gap_start, date AS gap_end FROM stored_bars {SERIES_WINDOW})
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 96 * 3600000000
"""

RETURN_OUTLIERS = f"""
SELECT *, daily_return / prior_volatility AS score FROM (
    SELECT {KEY}, close, daily_return, lag(volatility_10d) OVER series AS prior_volatility
    FROM {STORED_FEATURES} {SERIES_WINDOW})
WHERE isfinite(daily_return) AND isfinite(prior_volatility) AND prior_volatility > 1e-6
    AND round(abs(score), 6) > 5
"""

_SLASHED_AS_ISO = (
    r"regexp_replace(date_text, '^ *(\d\d)/(\d\d)/(\d{4}) *$', '\3-\1-\2')"
)

PARSE_SOURCE_DATES = f"""
SELECT date_text, form, date, {YEAR_AND_MONTH}, {PERIOD_KEY} AS period, row_count FROM (
    SELECT *, {parse_timestamp_sql("date_text")} AS iso,
        {parse_timestamp_sql(_SLASHED_AS_ISO)} AS date,
        CASE WHEN iso IS NOT NULL THEN 'iso' WHEN date IS NOT NULL THEN 'slashed' ELSE 'invalid' END
            AS form
    FROM (
        SELECT coalesce(date, '') AS date_text, count(*) AS row_count
        FROM source_history GROUP BY ALL))
"""

SOURCE_SNAPSHOT_DIFF = f"""
SELECT {BAR_COLUMNS}, count(*) FILTER (download = 1) AS history_count,
    count(*) FILTER (download = 2) AS refresh_count
FROM (SELECT *, 1 AS download FROM {HISTORY} UNION ALL SELECT *, 2 FROM {REFRESH})
GROUP BY ALL HAVING history_count <> refresh_count
"""

SOURCE_WAREHOUSE_RECONCILIATION = f"""
WITH sent AS (
    SELECT ticker, date, max(close) AS sent_close, true AS is_sent
    FROM (SELECT ticker, {parse_timestamp_sql("date")} AS date, close FROM source_history)
    WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ticker, date),
kept AS (
    SELECT ticker, date, max(close) AS kept_close, true AS is_kept
    FROM stored_bars SEMI JOIN sent USING (ticker) GROUP BY ticker, date)
SELECT * FROM (
    SELECT ticker, {YEAR_AND_MONTH},
        count(*) FILTER (is_sent AND is_kept AND sent_close IS NOT DISTINCT FROM kept_close)
            AS matching_bars,
        count(*) FILTER (is_sent AND is_kept AND sent_close IS DISTINCT FROM kept_close)
            AS differing_bars,
        count(*) FILTER (is_kept IS NULL) AS missing_bars,
        count(*) FILTER (is_sent IS NULL) AS extra_bars
    FROM sent FULL JOIN kept USING (ticker, date) GROUP BY ALL)
SEMI JOIN month_ledger USING (year, month)
"""

LINEAGE_AUDIT = f"""
SELECT file_name, lake.checksum IS NOT NULL AS in_lake, ledger.checksum IS NOT NULL AS in_ledger,
    coalesce(row_count, 0) AS stored_rows,
    CASE WHEN in_lake AND in_ledger THEN if(lake.checksum = ledger.checksum, 'current', 'stale')
         WHEN in_ledger THEN 'expired'
         ELSE if(stored_rows > 0, 'unrecorded', 'waiting') END AS status
FROM {file_checksums_sql("lake_files")} AS lake
FULL JOIN file_ledger AS ledger USING (file_name)
FULL JOIN (SELECT source_file AS file_name, count(*) AS row_count FROM stored_bars GROUP BY 1)
    USING (file_name)
"""
