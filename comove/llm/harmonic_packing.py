"""Packing documents into training sequences of a fixed token capacity.

Pieces are sorted into reciprocal classes: class k holds the lengths of which
exactly k fit into a sequence, and its sequences take k pieces each.  No
search for a fitting sequence is needed and classes don't compete, so every
task packs the documents it reads on its own, without a shuffle.

Long documents fill whole sequences.  What remains is cut into halves,
quarters and so on of the capacity, which fill their class without padding;
the last piece keeps at least a thirty-second of the capacity, so documents
aren't scattered into crumbs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.text_arrays import list_array, ragged_take
from comove.llm.tokenizer_files import BYTE_LEVEL_PATTERN, encode_batches, piece_encoder, share_file, tokenizer_path

CAPACITY = 1024
#: Stands for a missing ``doc_id`` inside tasks.
NO_ID = -(1 << 63)
FIELDS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


def cut_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into pieces: the document, start and length of each."""
    full = lengths // capacity
    rest = lengths - full * capacity
    parts = [(np.repeat(np.arange(len(lengths)), full), np.full(full.sum(), capacity))]
    size, least = capacity // 2, max(1, capacity // 32)
    while size >= 2 * least:
        cut = np.flatnonzero((rest >= size + least) | (rest == size))
        parts.append((cut, np.full(len(cut), size)))
        rest[cut] -= size
        size //= 2
    last = np.flatnonzero(rest)
    parts.append((last, rest[last]))
    document, length = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(document, kind="stable")
    document, length = document[order], length[order]
    before = np.cumsum(length) - length
    first = np.searchsorted(document, document)
    return document, before - before[first], length


class Packer:
    """Fills the classes' sequences of one task; pieces of unfilled ones wait for the next batch."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next, self.capacity = first_sequence, capacity
        self.waiting = {name: np.zeros(0, np.int64) for name in FIELDS[:4]}
        self.tokens = np.zeros(0, np.int32)

    def add(self, pieces: dict[str, np.ndarray], tokens: np.ndarray) -> pa.RecordBatch:
        """Take in pieces with their tokens, one after the other, and return those of filled sequences."""
        pieces = {name: np.concatenate([self.waiting[name], pieces[name]]) for name in self.waiting}
        tokens = np.concatenate([self.tokens, tokens])
        begins = np.cumsum(pieces["length"]) - pieces["length"]
        fits = self.capacity // pieces["length"]
        order = np.argsort(fits, kind="stable")
        fits = fits[order]
        first = np.searchsorted(fits, fits)
        rank = np.arange(len(order)) - first
        filled = rank < (np.searchsorted(fits, fits, side="right") - first) // np.maximum(fits, 1) * fits
        later = np.sort(order[~filled])
        self.waiting = {name: values[later] for name, values in pieces.items()}
        self.tokens = ragged_take(tokens, begins[later], self.waiting["length"])
        order, opens = order[filled], (rank % np.maximum(fits, 1) == 0)[filled]
        return self._batch(pieces, tokens, begins, order, opens)

    def finish(self) -> pa.RecordBatch:
        """Put the waiting pieces of all classes together, longest first."""
        lengths = self.waiting["length"]
        order = np.argsort(-lengths, kind="stable")
        opens, room = np.zeros(len(order), bool), 0
        for i, length in enumerate(lengths[order].tolist()):
            opens[i] = length > room
            room = (self.capacity if opens[i] else room) - length
        return self._batch(self.waiting, self.tokens, np.cumsum(lengths) - lengths, order, opens)

    def _batch(self, pieces, tokens, begins, order, opens) -> pa.RecordBatch:
        chosen = {name: values[order] for name, values in pieces.items()}
        chosen["sequence_id"] = self.next - 1 + np.cumsum(opens)
        before = np.cumsum(chosen["length"]) - chosen["length"]
        chosen["offset"] = before - np.maximum.accumulate(np.where(opens, before, 0))
        self.next += int(opens.sum())
        tokens = ragged_take(tokens, begins[order], chosen["length"])
        return pa.record_batch([*(pa.array(chosen[name], pa.int64()) for name in FIELDS),
                                list_array(tokens, chosen["length"])], [*FIELDS, "ids"])


def _with_checksum(batch: pa.RecordBatch, keep_ids: bool) -> pa.RecordBatch:
    ids = batch.column("ids")
    raw = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
    ends = (ids.offsets.to_numpy() * 4).tolist()
    sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
    columns = {name: batch.column(name) for name in FIELDS} | {"ids_crc32": sums}
    return pa.record_batch(columns | ({"ids": ids} if keep_ids else {}))


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 0, capacity: int = CAPACITY,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and pack all tokens into sequences of ``capacity``.

    Takes ``doc_id`` and ``text``; returns a row for each piece: its document,
    ``start`` and ``length`` in the document's tokens, the document's token
    count, its sequence and ``offset`` there, a CRC-32 of its ids as
    little-endian 32-bit integers and, with ``keep_ids``, the ids.  A null or
    empty text is the end id alone; repeated rows and rows without ``doc_id`` are
    packed each on its own.
    """
    vocabulary = share_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33, capacity)
        encode = piece_encoder(vocabulary.value, BYTE_LEVEL_PATTERN)
        for batch, ids, lengths in encode_batches(batches, encode, keep_spaces=True):
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            document, start, length = cut_lengths(lengths + 1, capacity)
            keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _with_checksum(packer.add({"doc_id": keys[document], "start": start, "length": length,
                                             "doc_tokens": (lengths + 1)[document]}, ids), keep_ids)
        yield _with_checksum(packer.finish(), keep_ids)

    columns = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long"
    packed = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
              .mapInArrow(run, columns + (", ids array<int>" if keep_ids else "")))
    return packed.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=False)
