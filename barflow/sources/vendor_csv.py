"""Read a large CSV file in parallel, even when quoted fields contain line breaks.

Spark's CSV reader can either split a file or parse multiline records, but not both. This module
reads the file as lines and reassembles the few multiline records using a running count of quotes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from barflow.functions.csv_text import is_complete_record, split_fields
from barflow.operators import folds
from barflow.operators.folds import WindowFrame
from barflow.operators.series import Series
from barflow.session import stage_to_parquet

# Strings that represent a missing value in vendor files. These match the default NA values in
# pandas.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_csv_text(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file with a header, or a directory of files sharing one, as string columns.

    A field is null if it is in :data:`NA_VALUES`, quoted or not, or is missing from a short record.
    Empty lines and repeated headers are skipped. A record with too many fields raises an error.
    """
    record = col("value")
    records = spark.read.text(location).where(record != "")
    first_row = records.select(record, split_fields(record)).first()
    if first_row is None:
        return records.drop("value")
    header, names = first_row
    if not records.where(~is_complete_record(record)).isEmpty():
        records = _read_multiline_records(spark, location)

    # Wrap the split in a generator so it runs once per record instead of once per column.
    exploded_fields = explode(array(split_fields(record))).alias("fields")
    fields = col("fields")
    error_message = concat(
        lit("More fields than the header has: "), array_join(fields, ",")
    )
    return (
        records.where(~record.isin("", header))
        .select(exploded_fields)
        .where(assert_true(size(fields) <= len(names), error_message).isNull())
        .select(
            *(_null_if_na(get(fields, i)).alias(name) for i, name in enumerate(names))
        )
    )


def _null_if_na(field: Column) -> Column:
    return when(~field.isin(*NA_VALUES), field)


def _read_multiline_records(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV records, where a line with an odd quote count starts or ends a multiline record."""
    line = col("value")
    order_columns = ("block", "line")
    lines = spark.read.text(location, lineSep="\n").select(
        line,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        (regexp_count(line, lit('"')) % 2).alias("odd"),
    )
    series = Series(stage_to_parquet(lines, "vendor-lines"), ["file"], order_columns)
    with_counts = series.running(
        series.rows, odd_before=folds.total(col("odd"), WindowFrame.EARLIER)
    )
    preceding_odd_count = zeroifnull("odd_before")
    is_single_line = (col("odd") == 0) & (preceding_odd_count % 2 == 0)
    sorted_lines = sort_array(collect_list(struct(*order_columns, line)))["value"]
    multiline_df = (
        with_counts.where(~is_single_line)
        .groupBy("file", floor(preceding_odd_count / 2))
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    record = regexp_replace(line, r"\r\z", "")
    quote_error = raise_error(
        concat(lit("Unbalanced quotes in: "), left(line, lit(200)))
    )
    validated = when(is_complete_record(record), record).otherwise(quote_error)
    return (
        with_counts.where(is_single_line)
        .select(record.alias("value"))
        .union(multiline_df.select(validated))
    )
