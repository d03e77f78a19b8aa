"""Read raw CSV files by header name and validate each file as a whole.

Spark's CSV reader maps columns by position across all files, which silently swaps values when
headers differ. This module maps each line using its own file's header, in a single query plan.
"""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    substring_index,
    transform,
    translate,
    when,
)

from barflow.functions.csv_text import (
    field_at,
    split_fields,
    split_lines,
    split_records,
)
from barflow.functions.dates import parse_timestamp
from barflow.functions.numbers import NUMBER_PARSERS, parse_double, parse_integer
from barflow.operators.keys import version_sort_key
from barflow.operators.skew import Lookup, estimate_row_bytes
from barflow.schemas import BAR_SCHEMA, CHUNK_SCHEMA, STORED_BAR_SCHEMA
from barflow.session import checkpoint_with_metrics, stage_to_parquet

OK, UNREADABLE = "ok", "unreadable"

# In priority order: a file gets the first status that applies to any of its lines.
STATUSES = (UNREADABLE, "bad_header", "no_ticker", "bad_date", "bad_number", OK)

# A column's inferred type is the first one that parses all of its non-null values.
_TYPE_PARSERS = {
    "bigint": parse_integer,
    "double": parse_double,
    "timestamp": parse_timestamp,
}


class RawFiles(NamedTuple):
    """Typed ``bars`` from the valid files, plus each file's ``status`` and ``line_count``."""

    bars: DataFrame
    verdicts: DataFrame


def parse_raw_files(blocks: DataFrame, one_per_key: bool = False) -> RawFiles:
    """Parse the output of ``Lake.blocks`` once, rejecting any file that has an invalid line.

    If ``one_per_key`` is set, deduplicate each file by date and ticker, keeping the bar with the
    highest version sort key.
    """
    lines = parse_lines(blocks)
    if one_per_key:
        # Group by file name last: the sort uses the first column's prefix, which most names share.
        lines = (
            lines.groupBy("ticker", "date", "file_name")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.min("fault").alias("fault"),
                F.max(version_sort_key(lines)).alias("winner"),
            )
            .select("*", "winner.*")
            .drop("winner")
        )
    lines = stage_to_parquet(lines, "parsed-lines")
    is_rejected = col("status") != OK
    name_bytes = estimate_row_bytes(lines.select("file_name"))
    statuses, rejected_bytes = checkpoint_with_metrics(
        get_file_statuses(lines), F.sum(when(is_rejected, name_bytes))
    )
    accepted = lines.filter("line_count > 0")
    if rejected_bytes:
        rejected = Lookup(
            statuses.filter(is_rejected).select("file_name"), rejected_bytes
        )
        accepted = rejected.join(accepted, ["file_name"], "left_anti")
    bars = accepted.withColumnRenamed("file_name", "source_file").select(
        STORED_BAR_SCHEMA.names
    )
    return RawFiles(bars, statuses)


def parse_lines(blocks: DataFrame) -> DataFrame:
    """Return one typed row per data line, with ``fault`` as an index into :data:`STATUSES`.

    A block with no data lines yields one row with ``line_count`` 0 so its header is still validated.
    """
    fields = _map_fields_to_columns(blocks)
    numeric_columns = {
        name: parse(col(f"{name}_text")) for name, parse in NUMBER_PARSERS.items()
    }
    lines = fields.withColumns(
        {"date": parse_timestamp(col("date_text")), **numeric_columns}
    )

    invalid_numbers = [
        isnotnull(f"{name}_text") & isnull(name) for name in NUMBER_PARSERS
    ]
    error_conditions = [
        col("is_unread"),
        ~col("is_good_header"),
        isnull("ticker") & (col("is_line") | ~col("has_ticker_column")),
        isnull("date") & col("is_line"),
        reduce(or_, invalid_numbers),
    ]
    status_index = coalesce(
        *(when(cond, i) for i, cond in enumerate([*error_conditions, lit(True)]))
    )
    line_count = col("is_line").cast("long").alias("line_count")
    return lines.select(
        "file_name", line_count, status_index.alias("fault"), *BAR_SCHEMA.names
    )


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`parse_lines` into a ``status`` and ``line_count`` per file."""
    return lines.groupBy("file_name").agg(
        get(lit(list(STATUSES)), F.min("fault")).alias("status"),
        F.sum("line_count").alias("line_count"),
    )


def ticker_from_file_name(file_name: Column) -> Column:
    """Return the base name's prefix before the first ``_``, or null if it is missing or empty."""
    base_name = substring_index(file_name, "/", -1)
    return when(instr(base_name, "_") > 1, substring_index(base_name, "_", 1))


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type and compute ``null_count`` for each header column of each file."""
    value = col("value")
    cells = (
        _explode_lines(blocks.withColumn("columns", _header_columns()))
        .select(
            "file_name", "fields", posexplode("columns").alias("index", "column_name")
        )
        .withColumn("value", field_at(col("fields"), col("index")))
    )
    non_null_count = count(value)
    candidate_types = [
        when((non_null_count > 0) & (count(parse(value)) == non_null_count), type_name)
        for type_name, parse in _TYPE_PARSERS.items()
    ]
    return cells.groupBy(
        "file_name", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        (count("fields") - non_null_count).alias("null_count"),
    )


def _header_columns() -> Column:
    """Return the header fields, unquoted but otherwise unchanged, or null if there is no header."""
    return split_fields(get(split_lines(col("header")), 0))


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block's body into one row of ``fields`` per line (null for an empty block)."""
    body = col("body")
    lines = when(col("is_chunk"), split_records(body)).otherwise(split_lines(body))
    exploded = blocks.withColumn("line", explode_outer(lines)).drop("body")
    return exploded.withColumn("fields", split_fields(col("line")))


def _map_fields_to_columns(blocks: DataFrame) -> DataFrame:
    """Map each line's fields to named columns, parsing the header once per block."""
    names = col("names")
    lowercase_names = transform(
        _header_columns(),
        lambda name: translate(name, ascii_uppercase, ascii_lowercase),
    )
    all_known_and_unique = size(
        array_intersect(names, lit(CHUNK_SCHEMA.names))
    ) == size(names)
    headers = blocks.withColumn("names", lowercase_names).withColumns(
        {
            "is_good_header": names.isNotNull()
            & array_contains(names, "date")
            & all_known_and_unique,
            "has_ticker_column": array_contains(names, "ticker"),
            "named_ticker": ticker_from_file_name(col("file_name")),
            **{
                f"{name}_at": (array_position(names, name) - 1).cast("int")
                for name in BAR_SCHEMA.names
            },
        }
    )
    raw_values = {
        name: field_at(col("fields"), col(f"{name}_at")) for name in BAR_SCHEMA.names
    }
    ticker = when(col("has_ticker_column"), raw_values.pop("ticker")).otherwise(
        col("named_ticker")
    )
    return _explode_lines(headers).select(
        "file_name",
        isnull("header").alias("is_unread"),
        "is_good_header",
        "has_ticker_column",
        isnotnull("line").alias("is_line"),
        ticker.alias("ticker"),
        raw_values.pop("name").alias("name"),
        *(value.alias(f"{name}_text") for name, value in raw_values.items()),
    )
