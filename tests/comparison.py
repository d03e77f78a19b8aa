"""Helpers for order-insensitive table comparison and for running reference SQL in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.features.trend import with_features
from barflow.schemas import FEATURE_SCHEMA
from barflow.sources.dataset import TABLE_SCHEMAS, table_path
from barflow.warehouse.catalog import Warehouse
from tests.builders import make_df

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n"
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_full_recompute(warehouse: Warehouse, bars: list[dict]) -> None:
    """Assert that the feature table matches a full recompute from ``bars``."""
    expected = with_features(make_df(warehouse.spark, bars)).select(
        FEATURE_SCHEMA.names
    )
    assert_same_rows(warehouse.features.read(), expected)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    types = {
        f.name: utc_type if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    doubles_last = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in doubles_last]
    )


def _equality_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = left.is_null().to_numpy() == right.is_null().to_numpy()
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), TOLERANCE, TOLERANCE, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
