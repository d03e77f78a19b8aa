"""Quarantine tables that hold rejected rows and files for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from barflow.operators.columns import conform_to_schema
from barflow.warehouse.table import Table


class QuarantineTable:
    """Deduplicated rejected records. ``copies`` counts a record's occurrences within its load."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        """Return all quarantined records."""
        return self.table.read()

    def add(self, rejected: DataFrame) -> None:
        """Append rejected records idempotently, so that retrying a load adds no duplicates."""
        record_counts = rejected.groupBy(rejected.columns).agg(
            count("*").alias("copies")
        )
        self.table.append_if_any(
            conform_to_schema(record_counts, self.table.schema).subtract(self.read())
        )
