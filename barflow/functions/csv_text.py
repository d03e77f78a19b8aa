"""Parse CSV text whose columns vary between files and cannot be read with a fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTE = '"'
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'
_CLOSED_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'


def is_complete_record(text: Column) -> Column:
    """Check that ``text`` is one record, with all quoted fields closed and no unquoted newlines."""
    return ~text.contains(_QUOTE) | text.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, dropping empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def split_records(text: Column) -> Column:
    """Split well-formed CSV into records, allowing line breaks inside quoted fields."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(line: Column) -> Column:
    """Split a line into comma-separated fields and unquote them."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains(_QUOTE), unquoted_fields).otherwise(split(line, ","))


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    length = F.length(field)
    is_quoted = field.startswith(_QUOTE) & field.endswith(_QUOTE) & (length > 1)
    unescaped = replace(field.substr(lit(2), length - 2), lit(_QUOTE * 2), lit(_QUOTE))
    return when(is_quoted, unescaped).otherwise(field)
