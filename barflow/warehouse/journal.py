"""A write-ahead journal that records a table's in-progress write for crash recovery."""

import json

from pyspark.sql import SparkSession

from barflow.sources import paths


class Journal:
    """A single-entry journal with a ``staging`` directory. State changes use an atomic rename."""

    def __init__(self, spark: SparkSession, journal_dir: str):
        self._spark = spark
        self.staging = f"{journal_dir}/rows"
        self._unfinished = f"{journal_dir}/unfinished.json"
        self._finished = f"{journal_dir}/finished.json"

    def begin(self, **metadata) -> None:
        """Record a pending write before it starts."""
        paths.write_text(self._spark, self._finished, json.dumps(metadata))
        paths.rename(self._spark, self._finished, self._unfinished)

    def finish(self) -> None:
        """Mark the pending write as committed."""
        paths.rename(self._spark, self._unfinished, self._finished)

    def unfinished(self) -> dict | None:
        """Return the metadata of the pending write, or ``None`` if there is none."""
        if not paths.exists(self._spark, self._unfinished):
            return None
        return json.loads(paths.read_text(self._spark, self._unfinished))
