"""Named dashboard queries over the stored bars in an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow.analytics import (
    identity,
    market,
    risk,
    signals,
    similarity,
    sketches,
    summaries,
)
from barflow.analytics.backtest import backtest_crossover_strategy
from barflow.analytics.swings import detect_swings
from barflow.sources.dataset import stored_bars


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of trend labels per month, per year and overall."""
    return summaries.compute_label_distribution(stored_bars(spark, data_dir))


def monthly_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly candles per ticker, with counts of uptrend and downtrend bars."""
    return summaries.build_monthly_candles(stored_bars(spark, data_dir))


def latest_ticker_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar with all features."""
    return summaries.get_latest_snapshot(stored_bars(spark, data_dir))


def month_end_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's features as of every month end, for month-on-month reports."""
    return summaries.get_month_end_snapshots(stored_bars(spark, data_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per day to show how broad a market move was."""
    return market.compute_market_breadth(stored_bars(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.get_top_movers(stored_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's beta and correlation relative to the market."""
    return market.compute_betas(stored_bars(spark, data_dir))


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the short moving average crosses the long one."""
    return signals.detect_crossovers(stored_bars(spark, data_dir))


def crossover_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate crossover signals by their 1-, 5- and 20-bar forward returns."""
    return signals.evaluate_crossovers(stored_bars(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily results of holding tickers from golden to death cross with holding them all."""
    return backtest_crossover_strategy(stored_bars(spark, data_dir))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into runs of consecutive bars with the same trend label."""
    return signals.find_streaks(stored_bars(spark, data_dir))


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend label transition probabilities per ticker."""
    return signals.compute_transition_probabilities(stored_bars(spark, data_dir))


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into up and down swings, ignoring reversals under five percent."""
    return detect_swings(stored_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(stored_bars(spark, data_dir))


def monthly_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by volatility within each month and assign them to quintiles."""
    return risk.rank_by_volatility(stored_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per month, for assessing risk and the trend threshold."""
    return sketches.estimate_return_quantiles(stored_bars(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active ticker counts, for monitoring feed coverage."""
    return sketches.estimate_active_tickers(stored_bars(spark, data_dir))


def approx_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that account for at least 0.1% of a month's traded volume."""
    return sketches.find_volume_leaders(stored_bars(spark, data_dir))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker pairs with highly similar daily trends."""
    return similarity.find_similar_pairs(stored_bars(spark, data_dir))


def ticker_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers by company so that each company's history can be read as one series."""
    return identity.find_identity_groups(stored_bars(spark, data_dir))
