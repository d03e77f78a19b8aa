"""Reference implementations of the dashboard queries in DuckDB SQL."""

from barflow.sql import (
    CANDLE_AGGREGATES,
    DAY_RETURNS,
    FEATURE_COLUMNS,
    KEY,
    ORDER_BY_LATEST,
    PERIOD_KEY,
    SERIES_WINDOW,
    STORED_FEATURES,
    UTC_DAY,
    YEAR_AND_MONTH,
)

TREND_ROLLUP = f"""
SELECT period, trend_label, count(*) AS bar_count,
    count(*) / sum(count(*)) OVER (PARTITION BY period) AS share,
    count(DISTINCT ticker) AS ticker_count,
    avg(daily_return) FILTER (isfinite(daily_return)) AS mean_return,
    sum(volume)::BIGINT AS total_volume
FROM (
    SELECT *, unnest([{PERIOD_KEY}, printf('%04d', year), 'all']) AS period FROM {STORED_FEATURES})
GROUP BY period, trend_label
"""

MONTHLY_TICKER_SUMMARY = f"""
SELECT ticker, year, month, {CANDLE_AGGREGATES},
    count(*) FILTER (trend_label = 'Uptrend') AS uptrend_bars,
    count(*) FILTER (trend_label = 'Downtrend') AS downtrend_bars
FROM {STORED_FEATURES} GROUP BY ALL
"""

LATEST_TICKER_SNAPSHOT = f"""
SELECT {FEATURE_COLUMNS}, count(*) OVER (PARTITION BY ticker) AS bar_count,
    min(date) OVER (PARTITION BY ticker) AS first_date
FROM {STORED_FEATURES}
QUALIFY row_number() OVER (PARTITION BY ticker {ORDER_BY_LATEST}) = 1
"""

MONTH_END_FEATURES = f"""
SELECT ticker, months.year, months.month, date, close, trend_label, ma10, ma20, volatility_10d,
    [bars.year, bars.month] < [months.year, months.month] AS carried
FROM (SELECT DISTINCT {YEAR_AND_MONTH} FROM stored_bars) AS months
JOIN {STORED_FEATURES} AS bars ON bars.year * 100 + bars.month <= months.year * 100 + months.month
QUALIFY row_number() OVER (PARTITION BY ticker, months.year, months.month {ORDER_BY_LATEST}) = 1
"""

DAILY_MARKET_BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY day))::BIGINT AS advance_decline_line FROM (
    SELECT day, count(*) FILTER (day_return > 0.1) AS advancers,
        count(*) FILTER (day_return < -0.1) AS decliners,
        count(*) FILTER (abs(day_return) <= 0.1) AS neutral, median(day_return) AS median_return
    FROM {DAY_RETURNS} GROUP BY day)
"""

DAILY_TOP_MOVERS = f"""
SELECT day, side,
    (row_number() OVER (PARTITION BY day, side ORDER BY -abs(day_return), ticker))::INT AS place,
    ticker, close, day_return
FROM (SELECT *, if(day_return > 0, 'gainer', 'loser') AS side FROM {DAY_RETURNS})
WHERE abs(day_return) > 0.1
QUALIFY place <= 10
"""

MARKET_BETA = f"""
SELECT ticker, count(*) AS day_count,
    if(least(stddev_samp(day_return), stddev_samp(market)) >= 1e-6,
       regr_slope(day_return, market), NULL) AS beta,
    if(beta IS NOT NULL, corr(day_return, market), NULL) AS correlation
FROM (SELECT *, median(day_return) OVER (PARTITION BY day) AS market FROM {DAY_RETURNS})
GROUP BY ticker HAVING day_count >= 20
"""

CROSSOVER_SIGNALS = f"""
SELECT {KEY}, signal, close, ma10, ma20 FROM (
    SELECT *, if(ma10 > ma20, 'golden', 'death') AS signal, row_number() OVER series AS place
    FROM {STORED_FEATURES} {SERIES_WINDOW})
WHERE place >= 20 AND isfinite(ma10) AND isfinite(ma20) AND abs(ma10 - ma20) > 1e-9 * abs(ma20)
{SERIES_WINDOW}
QUALIFY signal <> lag(signal) OVER series
"""

CROSSOVER_FORWARD_RETURNS = f"""
WITH outcomes AS (
    SELECT {KEY}, unnest([1, 5, 20]) AS horizon, unnest(closes) AS later FROM (
        SELECT {KEY},
            [lead(close, 1) OVER series, lead(close, 5) OVER series, lead(close, 20) OVER series]
                AS closes
        FROM stored_bars {SERIES_WINDOW}))
SELECT {YEAR_AND_MONTH}, signal, horizon, count(*) AS signal_count,
    avg((later - close) / close * 100) AS mean_return,
    avg(if(signal = 'golden', later > close, later < close)::INT) AS hit_rate
FROM ({CROSSOVER_SIGNALS}) JOIN outcomes USING ({KEY})
WHERE isfinite(close) AND close > 0 AND isfinite(later) AND later > 0
GROUP BY ALL
"""

PORTFOLIO_BACKTEST = f"""
WITH signals AS (
    SELECT ticker, {UTC_DAY} AS day, last(signal ORDER BY date, source_file) AS signal
    FROM ({CROSSOVER_SIGNALS}) GROUP BY ALL),
closing_days AS (
    SELECT *, lag(day) OVER (PARTITION BY ticker ORDER BY day) AS day_before FROM (
        SELECT DISTINCT ticker, {UTC_DAY} AS day FROM stored_bars
        WHERE isfinite(close) AND close > 0)),
positions AS (
    SELECT own.day, day_return, coalesce(signal = 'golden', false) AS held,
        lag(held, 1, false) OVER (PARTITION BY own.ticker ORDER BY own.day) AS held_before
    FROM (FROM {DAY_RETURNS} JOIN closing_days USING (ticker, day)) AS own
    ASOF LEFT JOIN signals ON own.ticker = signals.ticker AND day_before >= signals.day)
SELECT *, product(1 + strategy_return / 100) OVER (ORDER BY day) AS strategy_value,
    product(1 + market_return / 100) OVER (ORDER BY day) AS market_value
FROM (
    SELECT day, count(*) AS ticker_count, count(*) FILTER (held) AS held_count,
        count(*) FILTER (held <> held_before) AS trades,
        coalesce(sum(day_return) FILTER (held), 0) / count(*) AS strategy_return,
        avg(day_return) AS market_return
    FROM positions GROUP BY day)
"""

TREND_STREAKS = f"""
SELECT ticker, streak, trend_label, min(date) AS start_date, max(date) AS end_date,
    count(*) AS bar_count, last(close ORDER BY date, source_file) AS end_close
FROM (
    SELECT *, count(*) FILTER (begins) OVER series AS streak FROM (
        SELECT *, trend_label IS DISTINCT FROM lag(trend_label) OVER series AS begins
        FROM {STORED_FEATURES} {SERIES_WINDOW})
    {SERIES_WINDOW})
GROUP BY ALL
"""

TREND_TRANSITIONS = f"""
SELECT ticker, from_label, to_label, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY ticker, from_label) AS probability
FROM (
    SELECT ticker, lag(trend_label) OVER series AS from_label, trend_label AS to_label
    FROM {STORED_FEATURES} {SERIES_WINDOW})
WHERE from_label IS NOT NULL
GROUP BY ticker, from_label, to_label
"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT *, (peak - close) / peak * 100 AS drawdown FROM (
        SELECT ticker, date, close, row_number() OVER series AS place,
            max(close) OVER series AS peak
        FROM stored_bars WHERE isfinite(close) AND close > 0 {SERIES_WINDOW})),
troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, place) = 1)
SELECT troughs.ticker, troughs.drawdown AS max_drawdown, min(falls.date) AS peak_date,
    if(troughs.drawdown > 0, troughs.date, NULL) AS trough_date,
    min(falls.date) FILTER (falls.place > troughs.place) AS recovery_date
FROM troughs LEFT JOIN falls
    ON falls.ticker = troughs.ticker AND falls.close >= troughs.peak AND troughs.drawdown > 0
GROUP BY ALL
"""

MONTHLY_VOLATILITY_RANKING = f"""
SELECT *, (1 + (place - 1) * 5 // count(*) OVER (PARTITION BY year, month))::INT AS band FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year, month ORDER BY round(mean_volatility, 6) DESC, ticker) AS place
    FROM (
        SELECT year, month, ticker, avg(volatility_10d) AS mean_volatility
        FROM {STORED_FEATURES} WHERE isfinite(volatility_10d) GROUP BY ALL))
"""

APPROX_VOLUME_LEADERS = f"""
SELECT *, (sum(estimated_volume) OVER (PARTITION BY year, month))::BIGINT AS month_volume FROM (
    SELECT {YEAR_AND_MONTH}, ticker, sum(volume)::BIGINT AS estimated_volume
    FROM stored_bars WHERE volume > 0 GROUP BY ALL)
QUALIFY estimated_volume::HUGEINT * 1000 >= month_volume
"""

TICKER_IDENTITY_GROUPS = """
WITH RECURSIVE
listings AS (SELECT DISTINCT ticker, name FROM stored_bars WHERE trim(name, ' ') <> ''),
reachable(ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM stored_bars
    UNION
    SELECT reachable.ticker, onward.ticker FROM reachable
    JOIN listings ON listings.ticker = other JOIN listings AS onward USING (name))
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size, min(began) AS group_first_date
FROM reachable
JOIN (SELECT ticker AS other, min(date) AS began FROM stored_bars GROUP BY ticker) USING (other)
GROUP BY ticker
"""
