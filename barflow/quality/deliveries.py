"""Delivery checks for incoming bars: late arrivals and unknown tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, trim, unix_micros, upper, when

from barflow.functions.dates import MICROS_PER_DAY, utc_day
from barflow.operators.keys import has_complete_key
from barflow.schemas import BAR_KEY

LATENESS_THRESHOLD_DAYS = (1, 7, 31, 366)


def count_late_arrivals(batch_df: DataFrame) -> DataFrame:
    """Count the bars more than a day, week, month or year late, per day of first arrival.

    A batch load or stream with that lateness cutoff would have dropped them.
    """
    delay_days = (unix_micros("arrived_at") - unix_micros("date")) / MICROS_PER_DAY
    return (
        batch_df.filter(has_complete_key())
        .groupBy(*BAR_KEY)
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("bar_count"),
            *(
                count_if(delay_days > days).alias(f"over_{days}d")
                for days in LATENESS_THRESHOLD_DAYS
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def find_unknown_tickers(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the tickers in ``batch_df`` that are not in ``stored_df``, with their row counts.

    ``likely_ticker`` is set where exactly one stored ticker matches after trimming and uppercasing.
    """
    normalized_ticker = upper(trim("ticker")).alias("spelling")
    known_tickers_df = stored_df.select("ticker").distinct()
    unique_match = when(count("*") == 1, F.min("ticker"))
    suggestions_df = known_tickers_df.groupBy(normalized_ticker).agg(
        unique_match.alias("likely_ticker")
    )
    return (
        batch_df.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(count("*").alias("row_count"))
        .join(known_tickers_df, "ticker", "left_anti")
        .select("*", normalized_ticker)
        .join(suggestions_df, "spelling", "left")
        .drop("spelling")
    )
