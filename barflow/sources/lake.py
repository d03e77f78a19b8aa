"""DataFrame access to the lake's raw directory. File names and contents stay on the executors.

A *file* is the unit tracked by the ledger: either a single CSV object, or a chunk published by this
library as a ``chunk=<name>`` directory of *parts*. A name too long for one directory is split, with
its leading segments in parent directories ``prefix1=``, ``prefix2=`` and so on.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from barflow.functions.fingerprints import fingerprint
from barflow.operators.skew import lookup_join
from barflow.schemas import BOOLEAN, LONG, TEXT, build_schema
from barflow.session import checkpointed, checkpoint_with_metrics
from barflow.sources.object_store import ObjectStore

CSV_SUFFIX = ".csv"
CHUNK_COLUMN, PREFIX_COLUMN = "chunk", "prefix"
BLOCK_BYTES = 4 * 1024 * 1024

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 16 * 1024

# Directory levels to list before checking for more. Directories are repartitioned at each level.
_DEPTHS_PER_JOB = 3

# A chunk part's path: parent directories, directories encoding the chunk name, and the part file.
_ESCAPED_NAME_PATTERN = r"(?:[\w.+-]|%25|%2A)++"
_CHUNK_DIRS_PATTERN = rf"(?:{PREFIX_COLUMN}\d+={_ESCAPED_NAME_PATTERN}/)*+{CHUNK_COLUMN}={_ESCAPED_NAME_PATTERN}"
_CHUNK_PART_PATTERN = rf"\A(|.*?/)({_CHUNK_DIRS_PATTERN})/part-[^/]*\z"

_LISTING_SCHEMA = build_schema(path=TEXT, size_bytes=LONG)
_DIGEST_SCHEMA = build_schema(_LISTING_SCHEMA, file_name=TEXT, digest=TEXT)
_BLOCK_SCHEMA = build_schema(
    file_name=TEXT, is_chunk=BOOLEAN, header=BinaryType(), body=BinaryType()
)


def file_name_from_path(path: Column) -> Column:
    """Return the name of the logical file that the object at ``path`` belongs to."""
    parent_dir, chunk_dirs = (
        regexp_extract(path, _CHUNK_PART_PATTERN, group) for group in (1, 2)
    )
    escaped_name = regexp_replace(chunk_dirs, r"(\A|/)\w+=", "")
    # We URL-encode the name on write, and Spark then escapes its percent signs again.
    name = try_url_decode(replace(escaped_name, lit("%25"), lit("%")))
    return coalesce(
        when(path.rlike(_CHUNK_PART_PATTERN), concat(parent_dir, name)), path
    )


class Lake:
    """A directory tree of raw CSV files. A missing root directory is treated as an empty lake."""

    def __init__(self, spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self._block_bytes = block_bytes
        self._store = ObjectStore.at(spark, root)

    def parts(self, dir_filter: Column | None = None) -> DataFrame:
        """Recursively list the ``path``, ``size_bytes`` and ``file_name`` of every ``.csv`` object.

        ``dir_filter`` is an optional predicate on ``path``; only matching directories are listed.
        """
        is_dir = isnull("size_bytes")
        entry_filter = when(
            is_dir, True if dir_filter is None else dir_filter
        ).otherwise(col("path").endswith(CSV_SUFFIX))
        entries = self._entries([("", None)])
        num_partitions = self.spark.sparkContext.defaultParallelism
        for depth in count(1):
            entries = self._descend(entries).where(entry_filter)
            if depth % _DEPTHS_PER_JOB == 0:
                named_entries = entries.withColumn(
                    "file_name", file_name_from_path(col("path"))
                )
                entries, pending_dir_count = checkpoint_with_metrics(
                    named_entries, count_if(is_dir)
                )
                if not pending_dir_count:
                    return entries
            entries = entries.select(_LISTING_SCHEMA.names).repartition(
                num_partitions, "path"
            )

    def plain_parts(self, names: Sequence[str]) -> tuple[list[str], DataFrame]:
        """Return the ``names`` that exist as plain objects, and a DataFrame of their parts.

        Intended for a few names: each is looked up directly, without a directory listing.
        """
        sizes = {
            name: size for name in names if (size := self._store.size(name)) is not None
        }
        return list(sizes), self._entries(list(sizes.items())).withColumn(
            "file_name", col("path")
        )

    def with_digests(self, parts: DataFrame) -> DataFrame:
        """Add the MD5 ``digest`` of each part's contents, or null if the part is unreadable."""
        store = self._store

        def compute_digest(
            path: str, size_bytes: int, file_name: str
        ) -> Iterator[tuple]:
            yield path, size_bytes, file_name, store.md5(path)

        repartitioned_df = _repartition_by_size(
            parts.select(_DIGEST_SCHEMA.names[:-1]), col("size_bytes")
        )
        return checkpointed(_flat_map(repartitioned_df, compute_digest, _DIGEST_SCHEMA))

    def manifest(self) -> DataFrame:
        """Return the ``file_name``, ``size_bytes`` and ``checksum`` of every readable CSV file."""
        return (
            build_manifest(self.with_digests(self.parts()))
            .drop("has_two_forms")
            .dropna()
        )

    def blocks(self, parts: DataFrame, read_cost: int | None = None) -> DataFrame:
        """Read parts as text blocks, each with a ``header`` line and a ``body`` of complete lines.

        Large plain objects are split across tasks. Chunk parts are size-limited by the writer and
        may contain multiline fields, so each is read sequentially by one task. A failed read yields
        a null header and body. ``read_cost`` is the parts' :func:`estimate_read_cost`, if known.
        """
        store = self._store
        block_bytes = self._block_bytes

        def read_blocks(
            path: str, name: str, is_chunk: bool, start: int, end: int
        ) -> Iterator[tuple]:
            try:
                if is_chunk:
                    for block in store.read_records(path, block_bytes):
                        yield name, True, *block
                else:
                    yield name, False, *store.read_lines(path, start, end)
            except OSError:
                yield name, is_chunk, None, None

        is_chunk = col("path") != col("file_name")
        size = greatest("size_bytes", lit(1))
        step = when(is_chunk, size).otherwise(block_bytes)
        splits = parts.withColumn(
            "start", explode(sequence(lit(0), size - 1, step))
        ).select(
            "path",
            "file_name",
            is_chunk.alias("is_chunk"),
            "start",
            least(col("start") + step, "size_bytes").alias("end"),
        )
        blocks = _flat_map(
            _repartition_by_size(splits, col("end") - col("start"), read_cost),
            read_blocks,
            _BLOCK_SCHEMA,
        )
        return blocks.withColumns(
            {name: col(name).cast("string") for name in ("header", "body")}
        )

    def put(self, files: DataFrame) -> None:
        """Write each row's ``content`` to the object ``file_name``, overwriting it if it exists."""
        store = self._store

        def write_file(file_name: str, content: str) -> tuple:
            store.write(file_name, content.encode())
            return ()

        repartitioned_df = _repartition_by_size(
            files.select("file_name", "content"), octet_length("content")
        )
        _flat_map(repartitioned_df, write_file, _LISTING_SCHEMA).collect()

    def _entries(self, entries: list[tuple[str, int | None]]) -> DataFrame:
        # Build from an RDD so the size is unknown to the planner. A local relation would be
        # estimated as tiny, causing any data read from the lake through it to be broadcast.
        return self.spark.createDataFrame(
            self.spark.sparkContext.parallelize(entries, 1), _LISTING_SCHEMA
        )

    def _descend(self, entries: DataFrame) -> DataFrame:
        """Replace each directory in ``entries`` with its immediate children."""
        store = self._store

        def expand_entry(path: str, size_bytes: int | None) -> Iterable[tuple]:
            return store.entries(path) if size_bytes is None else [(path, size_bytes)]

        return _flat_map(entries, expand_entry, _LISTING_SCHEMA)


def build_manifest(parts: DataFrame) -> DataFrame:
    """Aggregate part sizes and digests per file. A single-part file's checksum is that part's MD5.

    The checksum is null if any part is unreadable. ``has_two_forms`` flags a name that exists as
    both a plain object and a chunk.
    """
    checksum = when(F.count("*") == 1, first("digest")).otherwise(fingerprint("digest"))
    is_plain = col("path") == col("file_name")
    return parts.groupBy("file_name").agg(
        F.sum("size_bytes").alias("size_bytes"),
        when(F.count("digest") == F.count("*"), checksum).alias("checksum"),
        (bool_or(is_plain) & bool_or(~is_plain)).alias("has_two_forms"),
    )


def with_copy_counts(manifest: DataFrame) -> DataFrame:
    """Add ``copies``: the number of manifest files with this file's checksum, including itself."""
    counts = checkpointed(
        manifest.groupBy("checksum").agg(F.count("*").alias("copies"))
    )
    return lookup_join(manifest, counts, ["checksum"]).select(
        *manifest.columns, "copies"
    )


def compute_archive_checksums(files: DataFrame) -> DataFrame:
    """Return each CSV's ``file_name`` and ``checksum`` from a DataFrame of names and contents."""
    csv_files = files.where(col("file_name").endswith(CSV_SUFFIX))
    return csv_files.select("file_name", md5("content").alias("checksum"))


def estimate_read_cost(size_bytes: Column) -> Column:
    """Return an aggregate expression for the total bytes to read plus a per-file open cost."""
    return zeroifnull(F.sum(size_bytes + _OPEN_COST_BYTES))


def _repartition_by_size(
    df: DataFrame, size_bytes: Column, io_cost: int | None = None
) -> DataFrame:
    """Repartition rows describing file operations, sizing the partition count by total I/O."""
    if io_cost is None:
        io_cost = df.agg(estimate_read_cost(size_bytes)).first()[0]
    num_partitions = max(
        ceil(io_cost / _TASK_BYTES), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *df.columns)


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row's values and emit the results in size-bounded Arrow batches."""
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.to_pydict().values()):
                for row in func(*values):
                    buffer.append(row)
                    buffer_bytes += sum(
                        len(value) for value in row if isinstance(value, str | bytes)
                    )
                    if buffer_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, schema)
