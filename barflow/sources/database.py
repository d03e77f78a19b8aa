"""Parallel JDBC reads and writes for the feature and file ledger tables.

Derby cannot store NaN, infinities or -0.0, and cannot compare unbounded text. On Derby, each table
is therefore a view over ``<name>_rows``, which adds a key digest for lookups and a code column that
encodes those special values.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    rtrim,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from barflow.features.history import TAIL_ROWS, get_latest_rows
from barflow.functions.dates import as_utc
from barflow.operators.columns import conform_to_schema, create_empty_df
from barflow.schemas import BAR_KEY, DOUBLE, FEATURE_SCHEMA, FILE_LEDGER_SCHEMA
from barflow.session import checkpointed, is_local_mode, get_shared_dir
from barflow.sources import paths

# "Table not found" SQLSTATE codes for Derby, PostgreSQL and MySQL/H2, respectively.
_TABLE_NOT_FOUND_SQL_STATES = ("42X05", "42P01", "42S02")

# The code has one marker per double column: one of these keys, or "." for a regular value.
_SPECIAL_DOUBLES = {"n": math.nan, "+": math.inf, "-": -math.inf, "0": -0.0}
_CODE = "special_doubles"
_DIGEST = "key_digest"
_PART = "part"


def get_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of this application's Derby database. No other process can open it."""
    scheme, _, shared_dir = paths.qualify_path(spark, get_shared_dir(spark)).partition(
        ":"
    )
    if scheme != "file" or not is_local_mode(spark):
        raise ValueError(
            "An embedded database needs one process and a local disk; name a server"
        )
    return (
        f"jdbc:derby:{shared_dir}/derby-{spark.sparkContext.applicationId};create=true"
    )


@dataclass(frozen=True)
class _BaseJdbcTable:
    """A JDBC table that is created on first write, with an index on its ``KEY`` column.

    ``options`` holds extra JDBC options, such as ``user`` and ``password``. ``connections`` limits
    the number of concurrent connections. Timestamps are converted using the JVM time zone, which
    should be UTC. Databases other than Derby must use exact string comparison, as PostgreSQL does.
    """

    SCHEMA: ClassVar[StructType]
    KEY: ClassVar[str]
    TIME: ClassVar[str]

    spark: SparkSession
    url: str
    name: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than "table not found" propagate."""
        return self._has(self.name)

    def insert(self, df: DataFrame) -> None:
        """Insert rows without checking for duplicates. Missing columns are filled with nulls."""
        is_new = not self.exists()
        table = f"{self.name}_rows" if is_new and self._is_derby else self._storage()
        self._write(self._encoded(conform_to_schema(df, self.SCHEMA), table), table)
        if is_new:
            index = f"{table.replace('.', '_')}_by_key"
            ddl = [
                f'CREATE INDEX {index} ON {table} ({self._key_in(table)}, "{self.TIME}" DESC)'
            ]
            if table != self.name:
                ddl += [
                    f"CREATE VIEW {self.name} AS SELECT {_format_column_list(self.SCHEMA.names)} FROM {table}"
                ]
            self._execute(*ddl)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _storage(self) -> str:
        is_view = (
            self._is_derby
            and self.name.isidentifier()
            and self._has(f"{self.name}_rows")
        )
        return f"{self.name}_rows" if is_view else self.name

    def _key_in(self, table: str) -> str:
        return _format_column_list([self.KEY if table == self.name else _DIGEST])

    def _time_range(self) -> tuple[int, int]:
        """Return the min and max ``TIME`` in epoch microseconds, computed in the database."""
        bound_queries = (
            f'SELECT {agg_func}("{self.TIME}") AS "{self.TIME}" FROM {self.name}'
            for agg_func in ("MIN", "MAX")
        )
        return _get_time_bounds_micros(
            self._load(f"({' UNION ALL '.join(bound_queries)}) AS ends"), self.TIME
        )

    def _scan(self, min_micros: int, max_micros: int) -> DataFrame:
        """Read the whole table, partitioned into equal time ranges between the given bounds."""
        epoch = datetime.fromtimestamp(0, UTC)
        lower, upper = (
            (epoch + timedelta(microseconds=ts)).isoformat(" ")
            for ts in (min_micros, max_micros)
        )
        partition_options = {
            "partitionColumn": self.TIME,
            "lowerBound": lower,
            "upperBound": upper,
        }
        return conform_to_schema(
            self._decoded(self._load(self._storage(), **partition_options)), self.SCHEMA
        )

    @contextmanager
    def _uploaded(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield the table name, and drop the table on exit."""
        table = f"barflow_{uuid.uuid4().hex}"
        try:
            self._write(df, table)
            yield table
        finally:
            if self._has(table):
                self._execute(f"DROP TABLE {table}")

    def _has(self, table: str) -> bool:
        try:
            self._load(table)
        except Py4JJavaError as error:
            if _get_sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def _options(self, table: str, **kwargs: str) -> dict[str, str]:
        conn_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }
        return {
            **conn_options,
            "fetchsize": "10000",
            "batchsize": "10000",
            **kwargs,
            **self.options,
        }

    def _load(self, table: str, **kwargs: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table, **kwargs))
            .load()
        )

    def _write(self, df: DataFrame, table: str) -> None:
        varchar_cols = [
            f"{name} VARCHAR(32)" for name in (_DIGEST, _CODE) if name in df.columns
        ]
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_cols)} if varchar_cols else {}
        )
        df.write.format("jdbc").options(**self._options(table, **type_options)).mode(
            "append"
        ).save()

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _doubles(self) -> list[str]:
        return [column.name for column in self.SCHEMA if column.dataType == DOUBLE]

    def _encoded(self, df: DataFrame, table: str) -> DataFrame:
        if table == self.name:
            return df
        markers = {name: _encode_special_double(col(name)) for name in self._doubles()}
        code = rtrim(concat_ws("", *markers.values()), lit("."))
        regular_values = {
            name: when(marker == ".", col(name)) for name, marker in markers.items()
        }
        return df.withColumns({**regular_values, _DIGEST: md5(self.KEY), _CODE: code})

    def _decoded(self, df: DataFrame) -> DataFrame:
        if _CODE not in df.columns:
            return df

        def decode_column(pos: int, name: str) -> Column:
            marker = substring(_CODE, pos, 1)
            return coalesce(
                name, *(when(marker == k, v) for k, v in _SPECIAL_DOUBLES.items())
            )

        double_cols = [
            (pos, name)
            for pos, name in enumerate(self._doubles(), 1)
            if name in df.columns
        ]
        decoded_cols = {name: decode_column(pos, name) for pos, name in double_cols}
        return df.withColumns(decoded_cols).drop(_CODE, _DIGEST)


class DatabaseTable(_BaseJdbcTable):
    """A table with the 17 feature columns. For reads, ``name`` may be an aliased subquery."""

    SCHEMA, KEY, TIME = FEATURE_SCHEMA, "ticker", "date"

    def append(self, df: DataFrame) -> None:
        """Insert rows whose key is not already stored, creating the table if needed.

        Each task commits independently, so a failed load may leave a partial write; a rerun inserts
        only the remaining rows. Missing columns are filled with nulls. ``df`` is evaluated twice.
        """
        if self.exists():
            bounds = _get_time_bounds_micros(df, "date")
            in_range = col("date").between(
                *(timestamp_micros(lit(ts)) for ts in bounds)
            )
            df = df.join(
                self._scan(*bounds).filter(in_range), list(BAR_KEY), "left_anti"
            )
        self.insert(df)

    def read(self) -> DataFrame:
        """Read the table in parallel by date range, or return no rows if it does not exist.

        Rows are deduplicated by key: if an executor is lost just after a task commits, the task is
        retried and writes its rows again.
        """
        if not self.exists():
            return create_empty_df(self.spark, FEATURE_SCHEMA)
        return self._scan(*self._time_range()).dropDuplicates(list(BAR_KEY))

    def history(self, spans: DataFrame, num_rows: int = TAIL_ROWS) -> DataFrame:
        """Return the keys and closes in each ticker's spans, plus at least ``num_rows`` prior rows.

        Each span has a ``ticker`` and runs from ``first`` to ``last``; null bounds default to the
        table's latest date. The spans are staged in the database and joined using its index, so
        only matching rows are transferred and the plan is the same for any number of tickers.
        """
        if not self.exists():
            return create_empty_df(self.spark, FEATURE_SCHEMA).select(*BAR_KEY, "close")
        table = self._storage()
        min_date, max_date = (timestamp_micros(lit(ts)) for ts in self._time_range())
        lookup_df = spans.select(
            col("ticker") if table == self.name else md5("ticker").alias(_DIGEST),
            pmod(F.hash("ticker", "first"), lit(self.connections)).alias(_PART),
            min_date.alias("since"),
            *(coalesce(name, max_date).alias(name) for name in ("first", "last")),
        )
        key = self._key_in(table)
        columns = _format_column_list(
            [*BAR_KEY, "close", *([_CODE] if table != self.name else [])], "bars."
        )
        with self._uploaded(lookup_df) as staging_table:
            # Look back twice as many rows, since a retried task may have written each one twice.
            self._execute(f"""
                UPDATE {staging_table} SET "since" = COALESCE((
                    SELECT "date" FROM {table} AS bars
                    WHERE bars.{key} = {staging_table}.{key} AND "date" < {staging_table}."first"
                    ORDER BY bars.{key}, "date" DESC
                    OFFSET {2 * num_rows - 1} ROWS FETCH FIRST 1 ROW ONLY), "since")""")
            history_query = f"""(
                SELECT "{_PART}", {columns} FROM {staging_table} JOIN {table} AS bars
                ON bars.{key} = {staging_table}.{key} AND "date" >= "since" AND "date" <= "last") AS near"""
            partition_options = {
                "partitionColumn": _PART,
                "lowerBound": "0",
                "upperBound": str(self.connections),
            }
            return checkpointed(
                self._decoded(self._load(history_query, **partition_options))
                .drop(_PART)
                .distinct()
            )

    def lookback(self, batch: DataFrame, num_rows: int = TAIL_ROWS) -> DataFrame:
        """Return the latest ``num_rows`` stored closes per ticker in ``batch``, by ``recency``."""
        null_bounds = dict.fromkeys(("first", "last"), lit(None).cast("timestamp"))
        spans = batch.select("ticker").dropna().distinct().withColumns(null_bounds)
        return get_latest_rows(self.history(spans, num_rows), num_rows)


class DatabaseLedger(_BaseJdbcTable):
    """A table tracking the ``checksum`` and ``processed_date`` of each loaded ``file_name``."""

    SCHEMA, KEY, TIME = FILE_LEDGER_SCHEMA, "file_name", "processed_date"

    def read(self) -> DataFrame:
        """Read all distinct ledger entries, or return no rows if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, FILE_LEDGER_SCHEMA)
        return self._scan(*self._time_range()).distinct()

    def record(self, files: DataFrame, processed_at: datetime | None = None) -> None:
        """Upsert file names, checksums and ``processed_at`` (default: now) in one transaction."""
        processed_date = lit(as_utc(processed_at or datetime.now(UTC))).alias(
            "processed_date"
        )
        if not self.exists():
            self.insert(create_empty_df(self.spark, FILE_LEDGER_SCHEMA))
        table = self._storage()
        entries = self._encoded(
            files.select("file_name", "checksum", processed_date), table
        )
        key = self._key_in(table)
        columns = _format_column_list(entries.columns)
        with self._uploaded(entries) as staging_table:
            self._execute(
                f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging_table})",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            )


def _format_column_list(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)


def _encode_special_double(value: Column) -> Column:
    # -0.0 and 0.0 compare equal, so cast to string to distinguish them.
    cases = [
        when((value == special_value) & (value.cast("string") != "0.0"), marker)
        for marker, special_value in _SPECIAL_DOUBLES.items()
    ]
    return coalesce(*cases, lit("."))


def _get_time_bounds_micros(df: DataFrame, col_name: str) -> tuple[int, int]:
    """Return a column's min and max in epoch microseconds, or ``(0, 0)`` if it has no values."""
    lower, upper = df.agg(
        unix_micros(F.min(col_name)), unix_micros(F.max(col_name))
    ).first()
    return lower or 0, upper or 0


def _get_sql_state(error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()
