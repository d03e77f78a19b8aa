"""Token ids in raw binary shards, with a minimal perfect hash index from document ids to offsets.

Directory layout of a store:

    shards/NNNNNNNNNN.ids   raw little-endian ids, in ascending doc_id order within and across files
    index/NNNNNN.mph        a length-prefixed perfect hash function, then one slot per key
    catalog/                Parquet: every document's id and location
    layout/                 JSON, written last: bytes per token id and the number of index parts

Each slot stores a key fingerprint and a document location. A lookup hashes the key to select the
index part, evaluates that part's perfect hash function, then does one read for the slot and one for
the token ids.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from barflow.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from barflow.llm.perfect_hash import PerfectHash
from barflow.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    document_id,
    numbers,
    iter_key_runs,
    get_shuffle_partitions,
    sanitized_text,
)
from barflow.llm.tokenizer import (
    CHUNKED_SLICE_BYTES,
    ChunkCache,
    load_library_tokenizer,
)
from barflow.operators.skew import Lookup
from barflow.session import stage_to_parquet
from barflow.sources import paths
from barflow.sources.object_store import ObjectStore

KEYS_PER_INDEX_PART = 65_536
TOKENS_PER_SHARD = 2**29

_LOCATION_COLUMNS = ("shard", "offset", "start", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, " + ", ".join(
    f"{name} long" for name in _LOCATION_COLUMNS
)
_LAYOUT_SCHEMA = "id_bytes int, index_parts int"
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_COLUMNS)]
)
_FINGERPRINT_SEED = 1000
_DOCUMENTS_PER_TASK = 100_000
_SHARDS_PER_TASK = 1000
# Slots at most this far apart are fetched in one read.
_SLOT_GAP = 256


class TokenStore:
    """A fully written token store on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = ObjectStore.at(spark, location)
        layout = (
            spark.read.schema(_LAYOUT_SCHEMA).json(f"{self.location}/layout").first()
        )
        self.id_bytes, self.index_parts = layout

    @classmethod
    def write(
        cls,
        documents_df: DataFrame,
        location: str,
        tokenizer_file: str,
        end_id: int,
        keys_per_part: int = KEYS_PER_INDEX_PART,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write the token ids to a new store.

        Null or empty text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values
        sort first, and rows with the same ``doc_id`` are adjacent, ordered by text hash. Only the
        first row of each non-null ``doc_id`` is indexed. Other columns are ignored, and empty input
        gives an empty store. Token ids take two bytes if the vocabulary allows it, otherwise four.
        """
        spark = documents_df.sparkSession
        location = location.rstrip("/")
        if paths.is_file_or_nonempty_dir(spark, location):
            raise FileExistsError(f"{location} is not empty")
        files = ObjectStore.at(spark, location)
        max_token_id = max(
            end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
        )
        id_bytes = 2 if max_token_id < 2**16 else 4
        encode = partial(
            _encoded, load_library_tokenizer(spark, tokenizer_file), end_id, id_bytes
        )

        # Sort before tokenizing so that range-partition sampling does not run the tokenizer. The
        # last two sort keys allow rows with the same doc_id to be split across partitions.
        sort_keys = ["doc_id", "text_hash", "origin"]
        keyed_df = documents_df.select(
            document_id(),
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("origin"),
            "text",
        )
        num_documents = documents_df.count()
        num_tasks = max(
            get_shuffle_partitions(spark), ceil(num_documents / _DOCUMENTS_PER_TASK)
        )
        locations_df = stage_to_parquet(
            keyed_df.repartitionByRange(num_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", sanitized_text().alias("text"))
            .mapInArrow(
                lambda batches: _write_shards(files, tokens_per_shard, encode(batches)),
                "doc_id long, shard long, offset long, n_tokens long",
            )
            .repartition(num_documents // _DOCUMENTS_PER_TASK + 1),
            "token-places",
        )
        _with_starts(locations_df).write.parquet(f"{location}/catalog")

        catalog_df = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{location}/catalog")
        num_parts = max(ceil(num_documents / keys_per_part), 1)
        key_counts_df = (
            _get_first_locations(catalog_df)
            .repartitionById(num_parts, _index_part(num_parts).cast("int"))
            .mapInArrow(partial(_write_index_part, files), "keys long")
        )
        key_counts_df.write.format("noop").mode("append").save()
        layout_df = spark.range(1, numPartitions=1).select(
            lit(id_bytes).alias("id_bytes"), lit(num_parts).alias("index_parts")
        )
        layout_df.write.json(f"{location}/layout")
        return cls(spark, location)

    def catalog(self) -> DataFrame:
        """Return each document's ``doc_id``, ``shard``, ``offset``, ``start`` and ``n_tokens``.

        ``offset`` is the token offset within the shard; ``start`` is the global token offset.
        """
        return self.spark.read.schema(_LOCATION_SCHEMA).parquet(
            f"{self.location}/catalog"
        )

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up the location of each distinct ``doc_id`` in ``keys_df``, using only the index.

        Null and unknown ids are dropped. Fingerprints of 64-bit ids are collision-free, so there
        are no false positives.
        """
        return (
            keys_df.select(document_id())
            .dropna()
            .distinct()
            .withColumn("part", _index_part(self.index_parts))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(partial(_look_up, self._files), _LOCATION_SCHEMA)
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and packed ``ids`` for each key found."""
        return self._read(self.locate(keys_df))

    def fetch_all(self) -> DataFrame:
        """Fetch every document: by key if it is indexed, otherwise by its catalog location."""
        catalog_df = self.catalog()
        unindexed_df = catalog_df.join(
            _get_first_locations(catalog_df), "start", "left_anti"
        )
        return self._read(self.locate(catalog_df).unionByName(unindexed_df))

    def _read(self, locations_df: DataFrame) -> DataFrame:
        return (
            locations_df.repartition(get_shuffle_partitions(self.spark), "shard")
            .sortWithinPartitions("start")
            .mapInArrow(
                partial(_read_ids, self._files, self.id_bytes),
                "doc_id long, start long, n_tokens long, ids binary",
            )
        )


def _with_starts(locations_df: DataFrame) -> DataFrame:
    """Add each document's global token offset as ``start``.

    The unpartitioned window only processes one row per shard.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = Lookup.of(
        locations_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "shard", zeroifnull(F.sum("size").over(preceding_shards)).alias("start")
        )
    )
    joined_df = shard_starts.join(locations_df, ["shard"])
    return joined_df.withColumn("start", col("start") + col("offset")).select(
        "doc_id", *_LOCATION_COLUMNS
    )


def _get_first_locations(catalog_df: DataFrame) -> DataFrame:
    first_location = F.min(struct(*_LOCATION_COLUMNS)).alias("place")
    return (
        catalog_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "place.*")
    )


def _index_part(num_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_parts))


def _shard_path(files: ObjectStore, shard: int) -> str:
    return f"{files.root}/shards/{shard:010d}.ids"


def _part_path(files: ObjectStore, part: int) -> str:
    return f"{files.root}/index/{part:06d}.mph"


@contextmanager
def _atomic_write(files: ObjectStore, path: str) -> Iterator[io.IOBase]:
    """Write a file atomically. Retries are safe because all task attempts write identical bytes."""
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    files.file_system.create_dir(directory)
    with files.file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    files.file_system.move(temp_path, path)


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def _encoded(
    tokenizer: WorkerSingleton[ChunkCache],
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            to_ragged_bytes(batch["text"])[1], CHUNKED_SLICE_BYTES
        ):
            ids, offsets = tokenizer.get().concatenated(batch["text"][row_slice])
            ids_with_eos = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            yield _EncodedBatch(
                batch["doc_id"][row_slice],
                ids_with_eos,
                offsets + np.arange(len(offsets)),
            )


def _write_shards(
    files: ObjectStore, tokens_per_shard: int, batches: Iterator[_EncodedBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents, rolling over to a new shard between batches when one is full."""
    first_shard, tokens_written = TaskContext.get().partitionId() * _SHARDS_PER_TASK, 0

    def get_current_shard(_) -> int:
        return first_shard + min(
            tokens_written // tokens_per_shard, _SHARDS_PER_TASK - 1
        )

    for shard, shard_batches in groupby(batches, get_current_shard):
        with _atomic_write(files, _shard_path(files, shard)) as stream:
            for doc_ids, ids, offsets in shard_batches:
                locations = {
                    "doc_id": doc_ids,
                    "shard": np.full(len(doc_ids), shard),
                    "offset": stream.tell() // ids.itemsize + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                stream.write(ids.view(np.uint8))
                tokens_written += len(ids)
                yield pa.record_batch(locations)


def _write_index_part(
    files: ObjectStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's index part, even if empty, so that a missing file is always an error."""
    empty_columns = [np.empty((1 + len(_LOCATION_COLUMNS), 0), np.int64)]
    doc_ids, *locations = np.hstack(
        empty_columns
        + [numbers(batch, "doc_id", *_LOCATION_COLUMNS) for batch in batches]
    )
    keys = doc_ids.view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    for name, values in zip(
        _SLOT_DTYPE.names, [mix64(keys, _FINGERPRINT_SEED), *locations]
    ):
        slots[name][slot_indices] = values
    serialized_hash = perfect_hash.to_bytes()
    with _atomic_write(
        files, _part_path(files, TaskContext.get().partitionId())
    ) as stream:
        stream.write(
            len(serialized_hash).to_bytes(8, "little")
            + serialized_hash
            + slots.tobytes()
        )
    yield pa.record_batch({"keys": [len(keys)]})


def _look_up(
    files: ObjectStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, rows in iter_key_runs(batch, "part"):
            keys = rows["doc_id"].to_numpy().view(np.uint64)
            with files.file_system.open_input_file(_part_path(files, part)) as file:
                hash_size = int.from_bytes(file.read(8), "little")
                slot_indices = PerfectHash.from_bytes(file.read(hash_size)).slots(keys)
                order = np.argsort(slot_indices)[np.count_nonzero(slot_indices < 0) :]
                keys, slots = keys[order], _read_slots(
                    file, 8 + hash_size, slot_indices[order]
                )
            is_match = slots["fingerprint"] == mix64(keys, _FINGERPRINT_SEED)
            locations = {name: slots[name][is_match] for name in _LOCATION_COLUMNS}
            yield pa.record_batch(
                {"doc_id": keys[is_match].view(np.int64), **locations}
            )


def _read_slots(
    file: pa.NativeFile, base_offset: int, sorted_indices: np.ndarray
) -> np.ndarray:
    slots = [np.empty(0, _SLOT_DTYPE)]
    for group in np.split(
        sorted_indices, np.flatnonzero(np.diff(sorted_indices) > _SLOT_GAP) + 1
    ):
        if len(group):
            first = int(group[0])
            count = int(group[-1] - group[0]) + 1
            data = file.read_at(
                count * _SLOT_DTYPE.itemsize, base_offset + first * _SLOT_DTYPE.itemsize
            )
            slots.append(np.frombuffer(data, _SLOT_DTYPE)[group - first])
    return np.concatenate(slots)


def _read_ids(
    files: ObjectStore, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read token ids in storage order, coalescing adjacent documents into a single read."""
    for batch in batches:
        for shard, rows in iter_key_runs(batch, "shard"):
            with files.file_system.open_input_file(_shard_path(files, shard)) as file:
                for row_slice in bounded_slices(
                    lengths_to_offsets(rows["n_tokens"].to_numpy()), SLICE_BYTES
                ):
                    starts, lengths = numbers(rows[row_slice], "offset", "n_tokens")
                    offsets = lengths_to_offsets(lengths)
                    run_bounds = run_offsets(starts - offsets[:-1])
                    sizes, positions = (
                        np.diff(offsets[run_bounds]),
                        starts[run_bounds[:-1]],
                    )
                    data = b"".join(
                        map(file.read_at, sizes * id_bytes, positions * id_bytes)
                    )
                    if len(data) != offsets[-1] * id_bytes:
                        raise OSError(f"{_shard_path(files, shard)} is cut short")
                    ids = to_binary_array(
                        np.frombuffer(data, f"<u{id_bytes}").astype("<u4"), offsets
                    )
                    metadata = rows[row_slice].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column("ids", ids)
