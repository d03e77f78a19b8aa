"""DuckDB SQL equivalents of the models that are fitted by aggregation."""

from barflow.sql import DAY_RETURNS, SERIES_WINDOW, STORED_FEATURES

WALK_FORWARD_TREND_BASELINE = f"""
WITH steps AS (
    SELECT year, month, earlier, later, count(*) AS examples FROM (
        SELECT year, month, lag(trend_label) OVER series AS earlier, trend_label AS later
        FROM {STORED_FEATURES} {SERIES_WINDOW})
    WHERE earlier IS NOT NULL GROUP BY ALL),
training AS (
    SELECT tested.year, tested.month, earlier, later, sum(examples) AS seen
    FROM (SELECT DISTINCT year, month FROM steps) AS tested
    JOIN steps ON steps.year * 100 + steps.month < tested.year * 100 + tested.month GROUP BY ALL),
model AS (
    SELECT year, month, earlier, first(later ORDER BY seen DESC, later) AS predicted
    FROM training GROUP BY ALL),
baseline AS (
    SELECT year, month, first(later ORDER BY seen DESC, later) AS commonest,
        sum(seen)::BIGINT AS train_count
    FROM (SELECT year, month, later, sum(seen) AS seen FROM training GROUP BY ALL) GROUP BY ALL)
SELECT year, month, train_count, sum(examples)::BIGINT AS test_count,
    sum(if(later = coalesce(predicted, 'Neutral'), examples, 0)) / test_count AS accuracy,
    sum(if(later = commonest, examples, 0)) / test_count AS baseline_accuracy
FROM steps JOIN baseline USING (year, month) LEFT JOIN model USING (year, month, earlier)
GROUP BY year, month, train_count
"""

TICKER_MOMENTUM_MODELS = f"""
SELECT ticker, count(*) AS pair_count,
    if(stddev_samp(x) >= 1e-6, regr_slope(y, x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    intercept + slope * last(y ORDER BY day) AS next_return
FROM (
    SELECT ticker, day, day_return AS y,
        lag(day_return) OVER (PARTITION BY ticker ORDER BY day) AS x
    FROM {DAY_RETURNS})
WHERE x IS NOT NULL GROUP BY ticker HAVING pair_count >= 20
"""

RISK_PROFILES = f"""
SELECT ticker, avg((trend_label = 'Uptrend')::INT) AS up_share,
    avg((trend_label = 'Downtrend')::INT) AS down_share,
    count(*) FILTER (isfinite(volatility_10d) AND round(volatility_10d, 6) > 2) / count(*)
        AS volatile_share
FROM {STORED_FEATURES} GROUP BY ticker HAVING count(*) >= 20
"""
