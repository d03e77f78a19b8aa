"""Row numbers, medians and top-N rows for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.series import Series


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so only a few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``."""
    series = Series(df, keys, order)
    one = lit(1)
    return series.finish(
        series.running(
            series.rows,
            place=folds.total(one),
            group_size=folds.total(one, WindowFrame.WHOLE),
        )
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, identity: str
) -> DataFrame:
    """Compute the exact ``median`` of the non-null ``value_column`` for each group.

    The ``identity`` column must be unique within a group. Spark's built-in ``median`` holds a
    group's values in memory, so this ranks them and averages the middle one or two instead.
    """
    ranked = with_row_numbers(
        df.select(*keys, value_column, identity), keys, [value_column, identity]
    )
    is_middle = F.abs(2 * col("place") - col("group_size") - 1) <= 1
    return (
        ranked.filter(is_middle).groupBy(*keys).agg(avg(value_column).alias("median"))
    )
