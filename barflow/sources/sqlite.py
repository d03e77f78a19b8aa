"""SQLite storage for features and the file ledger. Executors open the database file directly.

The file must be on a shared filesystem that supports file locking and is mounted at the same path
on every node. Tasks read concurrently, but commits are serialized.

Timestamps are stored as microseconds since the Unix epoch. Double columns have no declared type
because REAL drops the sign of -0.0. NaN is stored as the string ``NaN`` because SQLite converts it
to null. Spark does not validate UTF-8, so strings are stored, compared and fetched byte for byte.
"""

import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, islice
from pathlib import Path
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.features.history import TAIL_ROWS, get_latest_rows
from barflow.functions.dates import as_utc
from barflow.operators.columns import conform_to_schema, create_empty_df
from barflow.schemas import (
    BAR_KEY,
    DOUBLE,
    FEATURE_SCHEMA,
    FILE_LEDGER_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
)
from barflow.session import stage_to_parquet
from barflow.sources import paths

SQLITE_SCHEME = "sqlite:"

_COLUMN_TYPES = {
    DOUBLE: "",
    INT: "INTEGER",
    LONG: "INTEGER",
    TEXT: "TEXT",
    TIMESTAMP: "INTEGER",
}
_LOCK_TIMEOUT_SECONDS = 3600
_FETCH_SIZE = 10_000
_MAX_TIMESTAMP = 2**63 - 1


def get_or_create_sqlite_database(spark: SparkSession, directory: str) -> str:
    """Return the URL of the SQLite database in ``directory``, creating it if needed.

    A new file gets the same permissions as Spark's output files. SQLite's defaults allow only the
    owner to write, and executors may run as a different user.
    """
    scheme, _, local_path = paths.qualify_path(spark, directory).partition(":")
    if scheme != "file":
        raise ValueError(
            "A SQLite database needs a folder that all machines mount; name a server"
        )
    paths.make_dirs(spark, directory)
    db_path = Path(local_path, "warehouse.db")
    with suppress(FileExistsError):
        db_path.touch(0o600, exist_ok=False)
        db_path.chmod(paths.get_default_file_mode(spark))
    return f"{SQLITE_SCHEME}{db_path}"


@dataclass(frozen=True)
class _BaseSqliteTable:
    """A table with one row per ``KEY``, created on first write.

    ``url`` is ``sqlite:`` followed by the absolute path of an existing file. ``batch_rows`` is the
    number of rows a task commits or queries at a time.
    """

    SCHEMA: ClassVar[StructType]
    KEY: ClassVar[tuple[str, ...]]

    spark: SparkSession
    url: str
    name: str
    batch_rows: int = 100_000

    def exists(self) -> bool:
        """Return whether the table exists. Connection and query errors propagate."""
        return (
            self._fetch_one("SELECT 1 FROM pragma_table_info(?)", self.name) is not None
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows whose key does not exist yet, filling missing columns with null.

        A failed load may be partially committed; retrying the load or task inserts the rest.
        """
        self._write(df, "DO NOTHING")

    def read(self) -> DataFrame:
        """Read all rows in parallel by rowid range. A missing table yields an empty DataFrame."""
        if not self.exists():
            return create_empty_df(self.spark, self.SCHEMA)
        min_rowid, max_rowid = (
            self._fetch_one(f"SELECT COALESCE({agg}(rowid), 0) FROM {self._table}")[0]
            for agg in ("MIN", "MAX")
        )
        starts = [
            (start,) for start in range(min_rowid, max_rowid + 1, self.batch_rows)
        ]
        # An RDD has no size estimate. One based on these few rows would broadcast the whole table.
        ranges = self.spark.sparkContext.parallelize(starts, len(starts))
        query = f"""
            SELECT {_format_column_list(self.SCHEMA.names, "stored.")} FROM {self._table} AS stored
            WHERE rowid >= :start AND rowid < :start + {self.batch_rows}"""
        return self._select(
            query, self.spark.createDataFrame(ranges, "start long"), self.SCHEMA
        )

    @property
    def _table(self) -> str:
        return _quote_identifier(self.name)

    def _fetch_one(self, query: str, *parameters: str) -> tuple | None:
        with closing(_connect(self.url)) as connection:
            return connection.execute(query, parameters).fetchone()

    def _select(
        self, query: str, parameters: DataFrame, schema: StructType
    ) -> DataFrame:
        """Run ``query`` once per row of ``parameters`` and return the combined results."""
        fetch = partial(_fetch_batches, self.url, query, to_arrow_schema(schema))
        return parameters.mapInArrow(fetch, schema)

    def _create(self) -> None:
        column_defs = (
            f"{_quote_identifier(field.name)} {_COLUMN_TYPES[field.dataType]}"
            for field in self.SCHEMA
        )
        key_columns = [_quote_identifier(name) for name in self.KEY]
        # Unique indexes treat nulls as distinct, so keys containing nulls need a separate index.
        null_safe_key = ", ".join(f"COALESCE({name}, x'')" for name in key_columns)
        has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
        with closing(_connect(self.url)) as connection:
            connection.executescript(f"""
                BEGIN IMMEDIATE;
                CREATE TABLE IF NOT EXISTS {self._table} ({", ".join(column_defs)});
                CREATE UNIQUE INDEX IF NOT EXISTS {_quote_identifier(f"{self.name}_by_key")}
                    ON {self._table} ({", ".join(key_columns)});
                CREATE UNIQUE INDEX IF NOT EXISTS {_quote_identifier(f"{self.name}_by_null_key")}
                    ON {self._table} ({null_safe_key}) WHERE {has_null};
                COMMIT""")

    def _write(self, df: DataFrame, on_conflict: str) -> None:
        # Sort by key so each commit touches a contiguous index range instead of scattered pages.
        sorted_df = conform_to_schema(df, self.SCHEMA).orderBy(*self.KEY)
        self._create()
        write_partition = partial(
            _store, self.url, self._table, self.SCHEMA, on_conflict, self.batch_rows
        )
        sorted_df.mapInArrow(write_partition, "unused int").collect()


class SqliteTable(_BaseSqliteTable):
    """A table with the 17 feature columns."""

    SCHEMA, KEY = FEATURE_SCHEMA, ("ticker", "date", "source_file")

    def append(self, df: DataFrame) -> None:
        """Alias for :meth:`insert`, since the database already skips existing keys."""
        self.insert(df)

    def history(
        self, date_ranges: DataFrame, lookback_rows: int = TAIL_ROWS
    ) -> DataFrame:
        """Return keys and closes in each ticker's range, plus at least ``lookback_rows`` before it.

        A range runs from ``first`` to ``last``; a null bound means the end of the table. Tasks use
        index lookups, so only the matching rows are fetched regardless of the number of tickers.
        """
        schema = StructType([FEATURE_SCHEMA[name] for name in (*BAR_KEY, "close")])
        if not self.exists():
            return create_empty_df(self.spark, schema)
        bounds = (
            coalesce(unix_micros(name), lit(_MAX_TIMESTAMP)).alias(name)
            for name in ("first", "last")
        )
        num_partitions = self.spark.sparkContext.defaultParallelism
        ticker = col("ticker").cast("binary")
        parameters = date_ranges.select(ticker, *bounds).repartition(
            num_partitions, "ticker", "first"
        )
        ticker_filter = "ticker = CAST(:ticker AS TEXT)"
        query = f"""
            SELECT {_format_column_list(schema.names, "bars.")} FROM {self._table} AS bars
            WHERE {ticker_filter} AND date <= :last AND date >= COALESCE((
                SELECT date FROM {self._table} WHERE {ticker_filter} AND date < :first
                ORDER BY date DESC LIMIT 1 OFFSET {lookback_rows - 1}), {-_MAX_TIMESTAMP})"""
        history_df = self._select(
            query, parameters.sortWithinPartitions("ticker", "first"), schema
        )
        return stage_to_parquet(history_df.distinct(), "history")

    def lookback(self, batch: DataFrame, lookback_rows: int = TAIL_ROWS) -> DataFrame:
        """Return the latest ``lookback_rows`` stored closes per batch ticker, by ``recency``."""
        null_bounds = dict.fromkeys(("first", "last"), lit(None).cast("timestamp"))
        date_ranges = (
            batch.select("ticker").dropna().distinct().withColumns(null_bounds)
        )
        return get_latest_rows(self.history(date_ranges, lookback_rows), lookback_rows)


class SqliteLedger(_BaseSqliteTable):
    """A table tracking the ``checksum`` and ``processed_date`` of each loaded ``file_name``."""

    SCHEMA, KEY = FILE_LEDGER_SCHEMA, ("file_name",)

    def record(self, files: DataFrame, processed_at: datetime | None = None) -> None:
        """Upsert file names and checksums with ``processed_at`` (default now), atomically per row."""
        processed_date = lit(as_utc(processed_at or datetime.now(UTC))).alias(
            "processed_date"
        )
        self._write(
            files.select("file_name", "checksum", processed_date),
            "DO UPDATE SET checksum = excluded.checksum, processed_date = excluded.processed_date",
        )


def _connect(url: str) -> sqlite3.Connection:
    file_uri = f"{Path(url.removeprefix(SQLITE_SCHEME)).as_uri()}?mode=rw"
    return sqlite3.connect(
        file_uri, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None, uri=True
    )


def _store(
    url: str,
    table: str,
    schema: StructType,
    on_conflict: str,
    batch_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write rows via an in-memory staging table so the file is locked only during the copy."""
    rows = chain.from_iterable(
        zip(*map(_to_python_list, batch.columns)) for batch in batches
    )
    placeholders = (
        "CAST(? AS TEXT)" if field.dataType == TEXT else "?" for field in schema
    )
    stage_sql = f"INSERT INTO own.batch VALUES ({', '.join(placeholders)})"
    copy_sql = f"""
        INSERT INTO main.{table} ({_format_column_list(schema.names)})
        SELECT * FROM own.batch WHERE true ON CONFLICT {on_conflict}"""
    with closing(_connect(url)) as connection:
        connection.execute("ATTACH ':memory:' AS own")
        connection.execute(
            f"CREATE TABLE own.batch ({_format_column_list(schema.names)})"
        )
        for first_row in rows:
            connection.execute("BEGIN")
            connection.execute("DELETE FROM own.batch")
            connection.executemany(
                stage_sql, chain([first_row], islice(rows, batch_rows - 1))
            )
            connection.execute("COMMIT")
            connection.execute(copy_sql)
    return iter(())


def _fetch_batches(
    url: str, query: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(_connect(url)) as connection:
        connection.text_factory = bytes
        cursors = (
            connection.execute(query, params)
            for batch in batches
            for params in batch.to_pylist()
        )
        for rows in batched(chain.from_iterable(cursors), _FETCH_SIZE):
            yield pa.record_batch(
                list(map(_to_arrow_array, zip(*rows), schema.types)), schema
            )


def _to_python_list(column: pa.Array) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[pc.indices_nonzero(pc.is_nan(column))] = "NaN"
        values[pc.indices_nonzero(column.is_null())] = None
        return values.tolist()
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        column = column.cast(pa.large_binary())
    return column.to_numpy(zero_copy_only=False).tolist()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if pa.types.is_string(kind):
        return pa.array(values, pa.binary()).view(kind)
    if pa.types.is_floating(kind) and b"NaN" in values:
        values = [float(value) if value == b"NaN" else value for value in values]
    return pa.array(values, kind)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + _quote_identifier(name) for name in names)
