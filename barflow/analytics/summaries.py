"""Bar rollups and snapshots by period and ticker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from barflow.features.history import get_latest_rows, with_tail_features
from barflow.features.trend import DEFAULT_SPEC, add_features, with_returns
from barflow.functions.dates import (
    month_number,
    collect_months,
    period_key,
    utc_day,
    with_period,
)
from barflow.functions.numbers import finite_or_null, is_finite
from barflow.functions.trends import DOWNTREND, UPTREND
from barflow.operators.series import Series
from barflow.schemas import FEATURE_SCHEMA, PERIOD_COLUMNS, SERIES_ORDER

_MONTH_END_COLUMNS = ("date", "close", "trend_label", "ma10", "ma20", "volatility_10d")


def candle_aggregates() -> list[Column]:
    """Return expressions that aggregate bars into one OHLCV candle, ignoring non-finite prices."""
    sort_key = struct(*SERIES_ORDER)
    return [
        min_by("open", when(is_finite("open"), sort_key)).alias("open"),
        F.max(finite_or_null("high")).alias("high"),
        F.min(finite_or_null("low")).alias("low"),
        max_by("close", when(is_finite("close"), sort_key)).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    ]


def build_monthly_candles(bars: DataFrame) -> DataFrame:
    """Build one candle per ticker and month, with counts of uptrend and downtrend bars."""
    return (
        with_returns(bars)
        .groupBy("ticker", *PERIOD_COLUMNS)
        .agg(
            *candle_aggregates(),
            count_if(col("trend_label") == UPTREND).alias("uptrend_bars"),
            count_if(col("trend_label") == DOWNTREND).alias("downtrend_bars"),
        )
    )


def compute_label_distribution(bars: DataFrame) -> DataFrame:
    """Compute each trend label's bar count, share, ticker count, mean return and volume.

    Results are per month, per year and overall. Bars are pre-aggregated by ticker and month, so the
    three grouping sets expand subtotals rather than raw bars.
    """
    subtotals = (
        with_returns(bars)
        .groupBy("ticker", *PERIOD_COLUMNS, "trend_label")
        .agg(
            count("*").alias("bars"),
            F.sum(finite_or_null("daily_return")).alias("return_sum"),
            count(finite_or_null("daily_return")).alias("returns"),
            F.sum("volume").alias("volume"),
        )
    )
    grouping_sets = [
        ["trend_label", *PERIOD_COLUMNS],
        ["trend_label", "year"],
        ["trend_label"],
    ]
    totals = subtotals.groupingSets(grouping_sets, "trend_label", *PERIOD_COLUMNS).agg(
        F.sum("bars").alias("bar_count"),
        count_distinct("ticker").alias("ticker_count"),
        try_divide(F.sum("return_sum"), F.sum("returns")).alias("mean_return"),
        F.sum("volume").alias("total_volume"),
    )
    period = (
        when(isnull("year"), "all")
        .when(isnull("month"), format_string("%04d", "year"))
        .otherwise(period_key())
    )
    share = col("bar_count") / F.sum("bar_count").over(
        Window.partitionBy(*PERIOD_COLUMNS)
    )
    return totals.select(
        period.alias("period"),
        "trend_label",
        "bar_count",
        share.alias("share"),
        "ticker_count",
        "mean_return",
        "total_volume",
    )


def get_latest_snapshot(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its features, ``bar_count`` and ``first_date``.

    Only the last 20 bars of each ticker are shuffled.
    """
    latest = with_period(
        with_tail_features(get_latest_rows(bars)).filter(col("recency") == 1)
    )
    ticker_stats = bars.groupBy("ticker").agg(
        count("*").alias("bar_count"), F.min("date").alias("first_date")
    )
    return latest.join(ticker_stats, "ticker").select(
        *FEATURE_SCHEMA.names, "bar_count", "first_date"
    )


def get_month_end_snapshots(bars: DataFrame) -> DataFrame:
    """Return each ticker's features as of the end of every month in which any ticker traded.

    Months in which the ticker has no bars are forward-filled and flagged as ``carried``.
    """
    market_months = lit([month.number for month in collect_months(with_period(bars))])
    series = Series(bars, before=DEFAULT_SPEC.lookback, after=1)
    with_next_date = series.rows.withColumn(
        "next_date", lead("date").over(series.window)
    )
    features = with_period(series.finish(add_features(with_next_date, series.window)))
    month_end_bars = (
        features.filter(
            isnull("next_date") | (utc_day("next_date") > last_day(utc_day("date")))
        )
        .select(
            "ticker",
            month_number().alias("own"),
            struct(*_MONTH_END_COLUMNS).alias("bar"),
        )
        .withColumn(
            "next", lead("own").over(Window.partitionBy("ticker").orderBy("own"))
        )
    )
    covered_months = F.filter(
        market_months.cast("array<int>"),
        lambda month: (month >= col("own")) & (isnull("next") | (month < col("next"))),
    )
    return month_end_bars.withColumn("covered", explode(covered_months)).select(
        "ticker",
        (col("covered") / 100).cast("int").alias("year"),
        (col("covered") % 100).alias("month"),
        "bar.*",
        (col("covered") > col("own")).alias("carried"),
    )
