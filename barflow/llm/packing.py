"""Pack tokenized documents into training sequences using bounded-space online best-fit.

Each piece goes into the open sequence with the tightest fit. If it fits in none and the limit on
open sequences is reached, the fullest one is closed (Csirik and Johnson, 2001). Pieces are
partitioned round-robin into independent streams, so no source, id or text can cause task skew.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from barflow.llm.tasks import document_id
from barflow.llm.tokenizer import ID_BYTES, token_ids

# Each stream wastes about one sequence of capacity, which is negligible at this stream size.
DOCUMENTS_PER_STREAM = 32_768


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins.

    Bit f of ``_free_bits`` is set if some open bin has exactly f units free.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and the item's offset."""
        free_space = self._least_free(length)
        if free_space is not None:
            bin_id = self._take(free_space)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take(self._least_free(1))
            bin_id, free_space = self.used, self._capacity
            self.used += 1
        if free_space > length:
            self._bins_by_free[free_space - length].append(bin_id)
            self._free_bits |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int | None:
        candidate_bits = self._free_bits >> min_space
        return (
            min_space + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else None
        )

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def split_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter.
    """
    ids = token_ids(documents.sparkSession, tokenizer_file, end_id)
    piece_bytes = capacity * ID_BYTES
    last_piece = floor((F.length("ids") - 1) / piece_bytes).cast("int")
    piece_token_ids = substring("ids", col("piece") * piece_bytes + 1, piece_bytes)
    return (
        documents.select(document_id(), ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn("ids", piece_token_ids)
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    payload: Sequence[Column | str] = ("ids",),
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
) -> DataFrame:
    """Pack all tokens of ``documents`` into sequences of at most ``capacity`` tokens.

    Each document is tokenized, terminated with ``end_id`` and split only if it exceeds ``capacity``.
    The output has one row per piece: ``doc_id``, ``piece``, its ``start`` in the document, its
    ``length``, the ``payload`` columns, ``sequence_id`` and its ``offset`` in that sequence. The
    payload is the piece's binary-encoded ``ids`` or expressions derived from them.

    A null or empty text yields only the end id. Every input row is packed, including duplicates and
    rows with a null id. Ties go to the most recently used sequence. Other columns are ignored, and
    empty input gives empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    pieces = split_documents(documents, tokenizer_file, capacity, end_id)
    pieces = pieces.select("doc_id", "piece", "start", "length", *payload)
    num_documents = max(documents.count(), 1)
    streams = ceil(num_documents / documents_per_stream)
    # Hash each stream into groups, each sorted by descending length. Groups are sized to stay within
    # the open-bin limit, so short pieces can still fill the gaps left by the group's long pieces.
    num_groups = ceil(num_documents / streams / open_bins)
    group_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups))
    sorted_pieces = pieces.repartition(streams).sortWithinPartitions(
        group_id, desc("length"), *pieces.columns
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return sorted_pieces.mapInArrow(
        partial(_pack_stream, capacity, open_bins, streams), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_stream(
    capacity: int, open_bins: int, streams: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins)
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        placements = [bins.place(length) for length in batch["length"].to_pylist()]
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        packed_batch = batch.append_column(
            "sequence_id", pa.array(bin_ids * streams + partition_id)
        )
        yield packed_batch.append_column("offset", pa.array(offsets))
