"""Schemas for price bars at each pipeline stage, from the vendor CSV to the feature table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "name")
BAR_KEY = ("date", "ticker", "source_file")
SERIES_ORDER = ("date", "source_file")
PERIOD_COLUMNS = ("year", "month")
FEATURES = (
    "prev_close",
    "daily_return",
    "trend_label",
    "ma10",
    "ma20",
    "volatility_10d",
)

_QUOTE_SCHEMA = build_schema(
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG, ticker=TEXT, name=TEXT
)

SOURCE_SCHEMA = build_schema(build_schema(date=TEXT), _QUOTE_SCHEMA)
BAR_SCHEMA = build_schema(build_schema(date=TIMESTAMP), _QUOTE_SCHEMA)
CHUNK_SCHEMA = build_schema(BAR_SCHEMA, year=INT, month=INT)
STORED_BAR_SCHEMA = build_schema(BAR_SCHEMA, source_file=TEXT)
INCOMING_BAR_SCHEMA = build_schema(STORED_BAR_SCHEMA, arrived_at=TIMESTAMP)

FEATURE_SCHEMA = build_schema(
    BAR_SCHEMA,
    prev_close=DOUBLE,
    daily_return=DOUBLE,
    trend_label=TEXT,
    ma10=DOUBLE,
    ma20=DOUBLE,
    volatility_10d=DOUBLE,
    year=INT,
    month=INT,
    source_file=TEXT,
)

LAKE_FILE_SCHEMA = build_schema(file_name=TEXT, modified_at=TIMESTAMP, content=TEXT)
FILE_LEDGER_SCHEMA = build_schema(
    file_name=TEXT, checksum=TEXT, processed_date=TIMESTAMP
)
MONTH_LEDGER_SCHEMA = build_schema(
    year=INT, month=INT, checksum=TEXT, processed_date=TIMESTAMP
)
