"""Test that skew-aware operators match their standard Spark equivalents and distribute the work."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    median,
    nullif,
    pmod,
    posexplode,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from barflow.operators import folds
from barflow.operators.columns import conform_to_schema
from barflow.operators.components import connected_components
from barflow.operators.folds import WindowFrame
from barflow.operators.ranking import compute_exact_medians
from barflow.operators.series import SEGMENT_COLUMN, Series
from barflow.operators.skew import (
    MAX_SALT_BUCKETS,
    lookup_join,
    get_skew_threshold,
    salted_join,
)
from barflow.schemas import BAR_SCHEMA, LONG, build_schema
from barflow.session import overridden
from tests.builders import make_df, get_physical_plan
from tests.comparison import assert_same_rows


def reference_window():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 1,500 rows where two thirds share one key and every seventh value is null."""
    key = when(col("id") % 3 > 0, "hot").otherwise((col("id") % 100).cast("string"))
    value = when(col("id") % 7 > 0, pmod(xxhash64("id"), lit(1000)) / 8)
    return spark.range(1500, numPartitions=3).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("before", "after"), [(0, 0), (1, 0), (19, 3), (2, 60)])
def test_bounded_frames_span_segment_boundaries(skewed, before, after):
    def with_rolling_sum(df, window):
        return df.withColumn(
            "sum", F.sum("value").over(window.rowsBetween(-before, after))
        )

    series = Series(skewed, ["key"], ["id"], before, after)
    assert series.is_cut
    actual = series.finish(with_rolling_sum(series.rows, series.window))
    assert_same_rows(actual, with_rolling_sum(skewed, reference_window()))


def test_sampling_splits_hot_key_into_balanced_segments(spark):
    df = spark.range(400_000).select(
        greatest(col("id") % 20, lit(17)).alias("key"), "id"
    )
    series = Series(df, ["key"], ["id"], before=19, after=5)
    sizes = [
        row["count"]
        for row in series.rows.groupBy("key", SEGMENT_COLUMN).count().collect()
    ]
    assert max(sizes) < 1.5 * get_skew_threshold(spark, 400_000)
    assert sum(sizes) < 1.2 * 400_000

    def with_lag_and_lead(df, window):
        columns = {
            "first": lag("id", 19).over(window),
            "last": lead("id", 5).over(window),
        }
        return df.withColumns(columns)

    actual = series.finish(with_lag_and_lead(series.rows, series.window))
    assert_same_rows(actual, with_lag_and_lead(df, reference_window()))


@pytest.mark.parametrize("total", [30_000, 3_000_000, 3 * 10**12])
def test_skew_threshold_is_below_one_third_of_rows(spark, total):
    assert get_skew_threshold(spark, total) < total / 3


@pytest.mark.usefixtures("as_if_huge")
def test_segment_count_is_bounded_for_large_inputs(spark):
    assert 10**13 / get_skew_threshold(spark, 10**13) <= MAX_SALT_BUCKETS


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("span", "bounds"),
    [
        (WindowFrame.SO_FAR, (Window.unboundedPreceding, 0)),
        (WindowFrame.EARLIER, (Window.unboundedPreceding, -1)),
        (WindowFrame.LATER, (1, Window.unboundedFollowing)),
        (WindowFrame.WHOLE, (Window.unboundedPreceding, Window.unboundedFollowing)),
    ],
)
def test_running_aggregates_carry_across_boundaries_and_empty_segments(
    skewed, span, bounds
):
    value = col("value")
    window = reference_window().rowsBetween(*bounds)
    is_outside_gap = ~col("id").between(300, 700)
    series = Series(skewed, ["key"], ["id"], before=2)
    running_df = series.running(
        series.rows.filter(is_outside_gap),
        total=folds.total(value, span),
        most=folds.max_aggregator(value, span),
        least=folds.least(value, span),
        spread=folds.moments(value, span),
    )
    variance = try_divide("spread.m2", "spread.n")
    builtin_aggregates = {
        "total": F.sum,
        "most": F.max,
        "least": F.min,
        "spread": var_pop,
    }
    expected = skewed.filter(is_outside_gap).withColumns(
        {
            name: aggregate(value).over(window)
            for name, aggregate in builtin_aggregates.items()
        }
    )
    actual = running_df.withColumn("spread", variance).select(expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("as_if_huge")
def test_medians_are_exact(skewed):
    non_null_df = skewed.dropna()
    expected = non_null_df.groupBy("key").agg(median("value").alias("median"))
    assert_same_rows(
        compute_exact_medians(non_null_df, ["key"], "value", "id"), expected
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["hot", "3", "absent"], ["3"]])
def test_lookup_join_matches_standard_join(spark, skewed, how, keys):
    df = skewed.withColumn("key", nullif("key", lit("6")))
    lookup_df = spark.range(1).select(posexplode(lit(keys)).alias("entry", "key"))
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, request):
    df = spark.range(100)
    assert "Broadcast" in get_physical_plan(lookup_join(df, spark.range(10), ["id"]))
    request.getfixturevalue("as_if_huge")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, spark.range(10), ["id"])
    )


def test_salted_join_matches_standard_join(skewed):
    left = skewed.filter("id < 200").select("key", col("id").alias("left_id"))
    right = skewed.filter("id > 1100").select("key", col("id").alias("right_id"))
    assert_same_rows(
        salted_join(left, right, "key", tile_rows=30), left.join(right, "key")
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 150) for leaf in range(100, 200)),
        (500, 500),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG)
    )
    # Use tiny Arrow batches so that the distributed steps do nearly all of the work.
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        roots = dict(connected_components(edges_df).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 200), 100)


def test_conform_fills_missing_columns_and_rejects_unknown_or_duplicate_columns(spark):
    df = spark.range(1).select(lit("2.5").alias("CLOSE"), lit("A").alias("Ticker"))
    conformed = conform_to_schema(df, BAR_SCHEMA).first().asDict()
    assert conformed == dict.fromkeys(BAR_SCHEMA.names) | {"close": 2.5, "ticker": "A"}
    with pytest.raises(ValueError, match="Adj Close"):
        conform_to_schema(df.withColumn("Adj Close", lit(1)), BAR_SCHEMA)
    with pytest.raises(ValueError, match="close"):
        conform_to_schema(df.select("*", lit(1).alias("close")), BAR_SCHEMA)
