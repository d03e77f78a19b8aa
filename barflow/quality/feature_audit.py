"""Audit stored features by recomputing them from the stored close prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, when

from barflow.features.trend import with_features
from barflow.functions.numbers import finite_or_null
from barflow.schemas import BAR_KEY

FEATURES = (
    "prev_close",
    "daily_return",
    "trend_label",
    "ma10",
    "ma20",
    "volatility_10d",
)

_TOLERANCE = 1e-9


def find_stale_rows(features_df: DataFrame) -> DataFrame:
    """Return the keys and ``stale_columns`` of rows whose features differ from a full recompute.

    Stale rows result from appending late-arriving bars or from a job being killed mid-commit.
    """
    stored_df = features_df.select(
        *BAR_KEY, "close", *(col(name).alias(f"stored_{name}") for name in FEATURES)
    )
    stale_columns = concat_ws(",", *(when(_is_stale(name), name) for name in FEATURES))
    return (
        with_features(stored_df)
        .select(*BAR_KEY, stale_columns.alias("stale_columns"))
        .filter(col("stale_columns") != "")
    )


def _is_stale(name: str) -> Column:
    is_different = ~col(name).eqNullSafe(col(f"stored_{name}"))
    if name == "trend_label":
        return is_different
    abs_error = F.abs(finite_or_null(name) - finite_or_null(f"stored_{name}"))
    return coalesce(abs_error > _TOLERANCE * (1 + F.abs(name)), is_different)
