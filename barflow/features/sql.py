"""DuckDB SQL reference implementations of the feature queries."""

from barflow.features.splits import SPLIT_RATIOS
from barflow.sql import (
    FEATURE_COLUMNS,
    KEY,
    MERGED_BARS,
    ORDER_BY_LATEST,
    SERIES_WINDOW,
    STORED_FEATURES,
    feature_table_sql,
    features_sql,
)

TREND_FEATURES = feature_table_sql("stored_bars")

CUSTOM_WINDOW_FEATURES = f"""
SELECT {KEY}, close, daily_return, trend_label, ma50, ma200, volatility_30d
FROM {features_sql("stored_bars", averages=(50, 200), volatility=30, threshold=0.5)}
"""

CALENDAR_DAY_FEATURES = f"""
SELECT {KEY},
    avg(close) FILTER (isfinite(close)) OVER short AS ma_10d,
    avg(close) FILTER (isfinite(close)) OVER long AS ma_20d,
    stddev_samp(daily_return) FILTER (isfinite(daily_return)) OVER short AS volatility_10d,
    count(*) OVER short AS bars_10d
FROM {STORED_FEATURES}
WINDOW short AS (PARTITION BY ticker ORDER BY epoch_us(date) RANGE 10 * 86400000000 - 1 PRECEDING),
    long AS (PARTITION BY ticker ORDER BY epoch_us(date) RANGE 20 * 86400000000 - 1 PRECEDING)
"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH steps AS (
    SELECT ticker, date, lag(level) OVER days - level AS step,
        list_sort(list(level) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS old,
        list_sort(list(level) OVER (days ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS new
    FROM (
        SELECT ticker, date, ln(median(close)) AS level FROM stored_bars
        WHERE isfinite(close) AND close > 0 GROUP BY ALL)
    WINDOW days AS (PARTITION BY ticker ORDER BY date)),
sized AS (
    SELECT ticker, date, old[len(old) // 2 + 1] - new[len(new) // 2 + 1] AS shift,
        if(least(len(old), len(new)) >= 3 AND step * shift > 0,
           if(abs(step) < abs(shift), step, shift), NULL) AS lasting
    FROM steps),
matched AS (
    SELECT ticker, date, if(gap <= 0.1 * abs(ln(nearest)), nearest, NULL) AS ratio FROM (
        SELECT ticker, date, min(abs(lasting - ln(usual))) AS gap,
            arg_min(usual, abs(lasting - ln(usual))) AS nearest
        FROM (SELECT *, unnest({list(map(str, SPLIT_RATIOS))})::DOUBLE AS usual FROM sized)
        GROUP BY ALL)),
splits AS (
    SELECT ticker, date,
        if(count(ratio) OVER (days ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 0, ratio, NULL)
            AS split_ratio
    FROM matched WINDOW days AS (PARTITION BY ticker ORDER BY date))
SELECT {KEY}, close, split_ratio, close / coalesce(later, 1) AS adjusted_close
FROM stored_bars JOIN (
    SELECT *, product(split_ratio) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    FROM splits
) USING (ticker, date)
WHERE isfinite(close) AND close > 0
"""

LOOKBACK_ROWS = f"""
SELECT ticker, (row_number() OVER (PARTITION BY ticker {ORDER_BY_LATEST}))::INT AS recency,
    date, close, source_file, batch_start
FROM stored_bars
JOIN (SELECT ticker, min(date) AS batch_start FROM incoming_bars GROUP BY ticker) USING (ticker)
WHERE date < batch_start
QUALIFY recency <= 20
"""

INCREMENTAL_FEATURES = (
    f"SELECT {FEATURE_COLUMNS} FROM {features_sql(MERGED_BARS)} WHERE is_new"
)

_OLD_AND_NEW_COLUMNS = ", ".join(
    f"was.{name} AS old_{name}, merged.{name} AS new_{name}"
    for name in ("daily_return", "trend_label", "ma10", "ma20", "volatility_10d")
)

LATE_BAR_REPAIRS = f"""
SELECT {KEY}, rows_since_batch, {_OLD_AND_NEW_COLUMNS}
FROM {STORED_FEATURES} AS was
JOIN (
    SELECT *, list_position(
        list_reverse(list(is_new) OVER (series ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)), true
    ) AS rows_since_batch
    FROM {features_sql(MERGED_BARS)} {SERIES_WINDOW}
) AS merged USING ({KEY})
WHERE NOT is_new AND rows_since_batch > 0
"""

_ONE_SERIES_PER_DELIVERY = f"""(
    SELECT date, source_file, close, ticker AS symbol, known_from, known_to,
        struct_pack(ticker, known_from) AS ticker
    FROM (
        SELECT * FROM (
            SELECT *, lead(known_from) OVER (PARTITION BY ticker ORDER BY known_from) AS known_to
            FROM (SELECT DISTINCT ticker, arrived_at AS known_from FROM incoming_bars
                  WHERE date IS NOT NULL))
        JOIN (FROM stored_bars UNION ALL BY NAME FROM incoming_bars) USING (ticker)
        WHERE date IS NOT NULL AND coalesce(arrived_at <= known_from, true)
        QUALIFY row_number() OVER (PARTITION BY {KEY}, known_from ORDER BY
            arrived_at DESC, open DESC, high DESC, low DESC, close DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY symbol, known_from {ORDER_BY_LATEST}) <= 20)"""

POINT_IN_TIME_FEATURES = f"""
SELECT symbol AS ticker, known_from, known_to, date, source_file, close,
    prev_close, daily_return, trend_label, ma10, ma20, volatility_10d
FROM {features_sql(_ONE_SERIES_PER_DELIVERY)}
QUALIFY row_number() OVER (PARTITION BY symbol, known_from {ORDER_BY_LATEST}) = 1
"""

_ONE_SERIES_PER_FILE = """(
    SELECT date, close, source_file, ticker AS symbol, [ticker, source_file] AS ticker
    FROM stored_bars)"""

COLD_START_IMPACT = f"""
SELECT warm.source_file, count(*) AS row_count,
    count(*) FILTER (cold.daily_return IS NULL AND warm.daily_return IS NOT NULL) AS lost_returns,
    count(*) FILTER (cold.trend_label <> warm.trend_label) AS wrong_labels,
    count(*) FILTER (CASE
        WHEN isfinite(cold.ma20) AND isfinite(warm.ma20)
        THEN abs(cold.ma20 - warm.ma20) > 1e-9 * abs(warm.ma20)
        ELSE isfinite(cold.ma20) OR isfinite(warm.ma20) END) AS wrong_ma20
FROM {STORED_FEATURES} AS warm
JOIN {features_sql(_ONE_SERIES_PER_FILE)} AS cold
    ON cold.symbol = warm.ticker AND cold.date = warm.date AND cold.source_file = warm.source_file
GROUP BY ALL
"""
