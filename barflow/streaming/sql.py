"""DuckDB reference SQL for the final output of the streaming queries."""

from barflow.sql import (
    AFTER_HIGH_WATER_MARK,
    DEDUPLICATED_BATCH,
    CANDLE_AGGREGATES,
    MERGED_BARS,
    ORDER_BY_LATEST,
    PERIOD_KEY,
    STORED_COLUMNS,
    YEAR_AND_MONTH,
    feature_table_sql,
    features_sql,
    parse_timestamp_sql,
    raw_bars_sql,
    deduplicate_sql,
)

_FIRST_VERSIONS = """(
    SELECT * FROM lake_files
    UNION ALL SELECT * FROM lake_updates ANTI JOIN lake_files USING (file_name))"""

STREAM_NEW_FILES = feature_table_sql(deduplicate_sql(raw_bars_sql(_FIRST_VERSIONS)))

STREAM_MONTH_CHUNKS = f"""
SELECT route, period, count(*) AS row_count, sum(volume)::BIGINT AS total_volume FROM (
    SELECT volume, coalesce({PERIOD_KEY}, 'none') AS period,
        CASE WHEN date IS NULL THEN 'invalid' WHEN {AFTER_HIGH_WATER_MARK} THEN 'published' ELSE 'late' END
            AS route
    FROM (
        SELECT *, {YEAR_AND_MONTH}
        FROM (SELECT {parse_timestamp_sql("date")} AS date, volume FROM source_history)))
GROUP BY ALL
"""

STREAM_TREND_FEATURES = feature_table_sql(DEDUPLICATED_BATCH)

STREAM_DEDUPLICATE_BARS = f"""
SELECT DISTINCT {STORED_COLUMNS} FROM incoming_bars WHERE date IS NOT NULL AND ticker IS NOT NULL
"""

STREAM_WEEKLY_BARS = f"""
SELECT ticker, timezone('UTC', date_trunc('week', timezone('UTC', date))::TIMESTAMP) AS week_start,
    {CANDLE_AGGREGATES}
FROM stored_bars GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT ticker, date, source_file, close, prev_close, daily_return, trend_label, ma10, ma20,
    volatility_10d
FROM {features_sql(MERGED_BARS)}
QUALIFY row_number() OVER (PARTITION BY ticker {ORDER_BY_LATEST}) = 1
"""
