"""Packing documents into as few token sequences as possible, by exactly filling gaps.

How to combine lengths depends only on how often each length occurs, and there
are no more lengths than tokens in a sequence.  So the plan is made once from
these counts, whatever the size of the corpus: each sequence opens with the
longest length left, and an index of available lengths and their pair sums
tells whether one, two or three more pieces fill the gap exactly.  If not, the
longest piece that fits goes in first.  Every such combination is used as often
as its lengths allow.  Pieces then find their place in the plan by their rank
among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.text_arrays import list_array
from comove.llm.tokenizer_files import WORD_PATTERN, encode_batches, piece_encoder, share_file, tokenizer_path
from comove.session import run_dir

CAPACITY = 4096


class LengthIndex:
    """Available lengths, and the number of ways to add two of them up to each sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.known = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.known, self.known)[:len(counts)]

    def drop_exhausted(self) -> None:
        """Take lengths without pieces out of the pair sums."""
        for length in np.flatnonzero((self.left == 0) & (self.known > 0)).tolist():
            self.pairs[length:] -= 2 * self.known[:len(self.known) - length]
            if 2 * length < len(self.pairs):
                self.pairs[2 * length] += 1
            self.known[length] = 0

    def two(self, total: int) -> list[int]:
        """Two available lengths with this sum, as unequal as possible."""
        if total < 2 or not self.pairs[total]:
            return []
        small = np.arange(1, total // 2 + 1)
        found = (self.left[small] > 0) & (self.left[total - small] > (small * 2 == total))
        first = int(found.argmax())
        return [total - int(small[first]), int(small[first])] if found[first] else []

    def filling(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill a gap exactly; empty if there are none."""
        if self.left[gap]:
            return [gap]
        if found := self.two(gap):
            return found
        lengths = np.arange(1, gap - 1)
        for length in lengths[(self.left[lengths] > 0) & (self.pairs[gap - lengths] > 0)][::-1].tolist():
            self.left[length] -= 1
            rest = self.two(gap - length)
            self.left[length] += 1
            if rest:
                return [length, *rest]
        return []

    def longest(self, room: int) -> int:
        """The longest available length up to ``room``, or 0."""
        fitting = np.flatnonzero(self.left[1:room + 1])
        return int(fitting[-1]) + 1 if len(fitting) else 0


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths, and the number of sequences filled with each.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last index is the capacity.
    """
    index, capacity, plan = LengthIndex(counts), len(counts) - 1, []
    while opening := index.longest(capacity):
        combination, gap = [], capacity
        while gap and (opening := opening if gap == capacity else index.longest(gap)):
            chosen = index.filling(gap) if combination else []
            if not chosen:
                chosen = [opening] * min(gap // opening, int(index.left[opening]))
            for length in chosen:
                index.left[length] -= 1
            combination += chosen
            gap -= sum(chosen)
        used = Counter(combination)
        more = min(int(index.left[length]) // times for length, times in used.items())
        for length, times in used.items():
            index.left[length] -= more * times
        plan.append((combination, more + 1))
        index.drop_exhausted()
    return plan


def plan_slots(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """The plan seen from each length: rows of length, first rank, first sequence and offset, sorted.

    The piece of rank r lies in the last row whose first rank isn't above r.
    """
    slots, used, sequence = [], Counter(), 0
    for combination, times in plan:
        offset = 0
        for length in combination:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Tokenize whole texts and cut the long ones; ``nth`` counts a task's pieces of each length."""
    vocabulary = share_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = piece_encoder(vocabulary.value, WORD_PATTERN), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch, ids, lengths in encode_batches(batches, encode, keep_spaces=False):
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            lengths = lengths + 1
            pieces = -(-lengths // capacity)
            document = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, lengths[document] - piece * capacity)
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            raw, ends = memoryview(ids).cast("B"), np.append(0, np.cumsum(length) * 4).tolist()
            columns = {"doc_id": batch.column("doc_id").take(pa.array(document)), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(piece * capacity), "length": pa.array(length),
                       "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()),
                       "task": pa.array(np.full(len(length), task), pa.int32()), "nth": pa.array(nth)}
            yield pa.record_batch(columns | ({"ids": list_array(ids.astype(np.int32), length)} if keep_ids else {}))

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns + (", ids array<int>" if keep_ids else ""))


def pack_whole_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, capacity: int = CAPACITY,
                         keep_ids: bool = True) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, cutting only longer ones.

    Takes ``doc_id`` and ``text``; returns a row for each piece: its document
    and number there, ``start`` and ``length`` in the document's tokens, a
    CRC-32 of its ids as little-endian 32-bit integers, its sequence and
    ``offset`` there and, with ``keep_ids``, the ids.  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Repeated rows and rows
    without ``doc_id`` are packed each on its own; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing") + "/pieces"
    cut_pieces(docs, vocabulary_path, end_id, capacity, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = counts.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task"))
                                              - F.col("n")).alias("before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # no more rows than the capacity
        histogram[length] = n
    slots = plan_slots(plan_sequences(histogram))
    span = int(histogram.max()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = slots[:, 0] * span + slots[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(begins, length * span + rank, side="right") - 1]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            yield pa.record_batch(columns | {"sequence_id": pa.array(slot[:, 2] + rank - slot[:, 1]),
                                             "offset": pa.array(slot[:, 3])})

    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return ranked.select(*kept, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def whole_documents_packed(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_whole_documents(docs, tokenizer_path("word_bpe_49k.json"), keep_ids=False)
