"""Publish bars to the lake as named CSV chunks.

A month can be far too large for one file, so each chunk is a ``chunk=<name>`` partition directory
of part files. Spark stages the directory and moves it into place on job commit, so a failed job
publishes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    length,
    lit,
    url_encode,
)

from barflow.functions.dates import (
    Month,
    in_months,
    format_iso_timestamp,
    period_key,
    with_period,
)
from barflow.operators.columns import conform_to_schema, create_empty_df, union_by_name
from barflow.operators.skew import lookup_join
from barflow.schemas import CHUNK_SCHEMA
from barflow.sources import csv_format, paths
from barflow.sources.lake import CHUNK_COLUMN, CSV_SUFFIX, PREFIX_COLUMN, Lake
from barflow.sources.raw_files import parse_lines

# Maximum encoded name length per directory level. Still fits in 255 bytes after Spark escapes it.
_PIECE_LENGTH = 80


def month_chunk_name() -> Column:
    """Return the ``YYYY-MM.csv`` chunk name for each row's month."""
    return concat(period_key(), lit(CSV_SUFFIX))


def ticker_chunk_name() -> Column:
    """Return the ``<ticker>_YYYY-MM.csv`` chunk name for each row's ticker and month."""
    return concat("ticker", lit("_"), month_chunk_name())


def publish_if_absent(lake: Lake, bars: DataFrame, chunk_name: Column) -> None:
    """Publish chunks, skipping names that already exist as a chunk or a plain object."""
    df = conform_to_schema(bars, CHUNK_SCHEMA).withColumn("file_name", chunk_name)
    if paths.is_file_or_nonempty_dir(lake.spark, lake.root):
        published_df = _list_top_level_parts(lake).select("file_name").distinct()
        df = lookup_join(df, published_df, ["file_name"], "left_anti")
    _write(lake, df)


def overwrite_chunks(lake: Lake, bars: DataFrame, chunk_name: Column) -> None:
    """Publish every chunk with rows in ``bars``, overwriting existing chunks of the same name.

    A plain object with the same name belongs to another tool and is left in place. Loads report
    the name conflict until that object is removed.
    """
    _write(
        lake, conform_to_schema(bars, CHUNK_SCHEMA).withColumn("file_name", chunk_name)
    )


def publish_missing_months(
    lake: Lake, bars: DataFrame, months: Sequence[Month]
) -> None:
    """Like :func:`publish_if_absent`, but check and publish only the chunks for ``months``."""
    missing_months = [
        month
        for month in months
        if not any(
            paths.is_file_or_nonempty_dir(
                lake.spark, f"{lake.root}/{prefix}{month}{CSV_SUFFIX}"
            )
            for prefix in ("", f"{CHUNK_COLUMN}=")
        )
    ]
    if missing_months:
        df = conform_to_schema(bars.filter(in_months(missing_months)), CHUNK_SCHEMA)
        _write_at_depth(lake, df.withColumn("file_name", month_chunk_name()), 1)


def read_chunks(lake: Lake, months: Sequence[Month] | None = None) -> DataFrame:
    """Read the monthly files for ``months``, or all top-level files if ``months`` is None."""
    if months is None:
        return _read_parts(lake, _list_top_level_parts(lake))
    file_names = [f"{month}{CSV_SUFFIX}" for month in months]
    plain_names, plain_parts = lake.plain_parts(file_names)
    dfs = [_read_parts(lake, plain_parts)] if plain_names else []
    if chunk_dirs := [
        f"{lake.root}/{CHUNK_COLUMN}={name}"
        for name in file_names
        if name not in plain_names
    ]:
        reader = lake.spark.read.options(**csv_format.READ_OPTIONS).schema(CHUNK_SCHEMA)
        dfs.append(reader.csv(list(map(paths.as_pattern, chunk_dirs))))
    return union_by_name(*dfs) if dfs else create_empty_df(lake.spark, CHUNK_SCHEMA)


def _list_top_level_parts(lake: Lake) -> DataFrame:
    return lake.parts(col("path").rlike(rf"\A({CHUNK_COLUMN}|{PREFIX_COLUMN}1)="))


def _read_parts(lake: Lake, parts: DataFrame) -> DataFrame:
    lines = parse_lines(lake.blocks(parts)).filter("line_count > 0")
    # The generator blocks predicate pushdown, so a filter on the month does not repeat the parsing.
    lines = lines.withColumn("date", explode(array("date")))
    return with_period(lines).select(CHUNK_SCHEMA.names)


def _write(lake: Lake, df: DataFrame) -> None:
    """Run one write per partition depth that the chunk names need, which is nearly always 1."""
    depth_expr = ceil(length(url_encode("file_name")) / _PIECE_LENGTH)
    for (depth,) in df.select(depth_expr).distinct().collect():
        _write_at_depth(lake, df.filter(depth_expr == depth), depth)


def _write_at_depth(lake: Lake, df: DataFrame, depth: int) -> None:
    # URL-encoding keeps directory names ASCII regardless of each node's locale.
    encoded_name = url_encode("file_name")
    partition_cols = [
        *(f"{PREFIX_COLUMN}{level}" for level in range(1, depth)),
        CHUNK_COLUMN,
    ]
    partition_exprs = {
        col_name: encoded_name.substr(1 + i * _PIECE_LENGTH, _PIECE_LENGTH)
        for i, col_name in enumerate(partition_cols)
    }
    # Rebalancing coalesces a small chunk into one part file and splits a large one across tasks.
    (
        df.withColumns(partition_exprs)
        .drop("file_name")
        .hint("rebalance", *partition_cols)
        .withColumn("date", format_iso_timestamp("date"))
        .withColumnsRenamed(csv_format.HEADER_NAME_MAP)
        .write.options(**csv_format.WRITE_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy(partition_cols)
        .mode("overwrite")
        .csv(lake.root)
    )
