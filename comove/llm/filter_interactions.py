"""Which documents each quality filter removes, depending on the order in which filters run.

One pass over the bytes of all texts finds what the filters need.  A table
gives, for the state "inside a word or not" and each byte, what happens there:
a word begins, a capital, a symbol or a new character is counted.  Word spans go
into a hash table whose hits are verified byte by byte, so the number of
different words is exact.  After that only failed filters are counted, and
every order of filters follows from these few counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.text_arrays import SPACES, SpanHasher, mix, small_batches

BEGINS, CAPITAL, SYMBOL, CHARACTER = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state (1: inside a word) after each byte, and the events by state and byte."""
    inside = np.array([byte not in SPACES for byte in range(256)], np.uint8)
    events = np.zeros((2, 256), np.uint8)
    events[0] |= inside * BEGINS
    events[:, ord("A"):ord("Z") + 1] |= CAPITAL
    events[:, list(SYMBOLS)] |= SYMBOL
    events[:, [byte for byte in range(256) if byte & 0xC0 != 0x80]] |= CHARACTER
    return inside, events


INSIDE, EVENTS = transitions()


def same_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether spans of equal length that begin at ``a`` and ``b`` are equal; ``words[i]`` is the 8 bytes from i on."""
    same, open_, done = np.ones(len(a), bool), np.arange(len(a)), 0
    while len(open_):
        beyond = np.maximum(done + 8 - lengths[open_], 0).astype(np.uint64) * np.uint64(8)
        differ = ((words[a[open_] + done] ^ words[b[open_] + done]) << beyond) != 0
        same[open_[differ]] = False
        done += 8
        open_ = open_[~differ & (lengths[open_] > done)]
    return same


def distinct_spans(data: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
                   ) -> np.ndarray:
    """One span for each different word of each text, by a hash table with verified hits."""
    padded = np.append(data, np.zeros(16, np.uint8))
    words = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    size = 1 << max(4, int(2 * len(starts)).bit_length())
    table, lengths = np.full(size, -1, np.int64), ends - starts
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    waiting, first = np.arange(len(starts)), []
    while len(waiting):
        slot = (keys[waiting] & np.uint64(size - 1)).astype(np.int64)
        free = table[slot] < 0
        table[slot[free]] = waiting[free]
        held = table[slot]
        first.append(held[held == waiting])
        equal = (text[held] == text[waiting]) & (lengths[held] == lengths[waiting])
        check = np.flatnonzero(equal & (held != waiting))
        equal[check] = same_bytes(words, starts[held[check]], starts[waiting[check]], lengths[waiting[check]])
        waiting = waiting[~equal]
        keys[waiting] = mix(keys[waiting] + np.uint64(1))
    return np.concatenate([np.zeros(0, np.int64), *first])


def text_measures(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> dict[str, np.ndarray]:
    """Words, different words, capitals, symbols and characters of each text."""
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = INSIDE[data]
    after = state.copy()
    state[offsets] = 0
    events = EVENTS[state[:-1], data]
    counts = {name: np.diff(np.searchsorted(np.flatnonzero(events & event), offsets))
              for name, event in (("words", BEGINS), ("capitals", CAPITAL), ("symbols", SYMBOL), ("characters", CHARACTER))}
    starts = np.flatnonzero(events & BEGINS)
    leaves = after[1:] > state[1:]  # the last byte of a text, inside a word
    leaves[:-1] |= (state[1:-1] > 0) & (INSIDE[data[1:]] == 0)
    ends = np.flatnonzero(leaves) + 1
    text = np.repeat(np.arange(len(offsets) - 1), counts["words"])
    found = distinct_spans(data, text, starts, ends, hasher(data, starts, ends))
    return counts | {"different": np.bincount(text[found], minlength=len(offsets) - 1)}


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the text's SHA-256 and the letters of the filters A to D that it fails."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch, data, offsets in small_batches(batches):
            found = text_measures(data, offsets, hasher)
            fails = np.stack([found["words"] < 200, 100 * found["different"] < 50 * found["words"],
                              100 * found["capitals"] > 3 * found["characters"], found["symbols"] > 0])
            names = np.array(["".join(f for i, f in enumerate("ABCD") if code >> i & 1) for code in range(16)])
            raw, ends = memoryview(np.ascontiguousarray(data)), offsets.tolist()
            digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                                   "digest": pa.array(digests, pa.binary()),
                                   "fails": pa.array(names[(1 << np.arange(4)) @ fails].tolist(), pa.string())})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), "text")
            .mapInArrow(run, "doc_id long, lang string, digest binary, fails string"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every place in every order, per language.

    The filters fail a text A of under 200 words, B with under half of its
    words different, C with over 3% capitals, D with one of ``#$%&*|`` and E
    equal to the text of any smaller ``doc_id``.  Returns ``part`` (the language;
    empty for null), ``filter_order``, ``step`` and the documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but gone before),
    ``unique_fails`` (failing it alone), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, its removals added up over all orders.  A null text
    is empty.  Rows without ``doc_id`` never fail E; of rows that repeat the
    smallest id of a text, one stays.  Other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = F.col("doc_id").isNotNull().alias("known")
    same = (failed_filters(docs).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
            .groupBy("digest", "lang", "fails", "good", "toxic", known)
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    stays = (F.when(~F.col("known"), F.col("n"))
             .when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), 1).otherwise(0))
    split = F.inline(F.array(F.struct(F.col("fails").alias("fails"), F.col("stay").alias("n")),
                             F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("stay")).alias("n"))))
    counts = (same.withColumn("stay", stays.cast("long")).select("lang", "good", "toxic", split)
              .groupBy("lang", "fails").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))
    orders = F.split(F.lit(",".join(map("".join, permutations("ABCDE")))), ",")
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails"))
             .withColumn("hit", F.expr("contains(fails, filter)")))

    def total(condition: str, value: str = "n") -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col(value)).otherwise(0))

    found = steps.groupBy(F.col("lang").alias("part"), "filter_order", "step", "filter").agg(
        total("NOT gone AND NOT hit").alias("kept"), total("NOT gone AND hit").alias("removed"),
        total("gone AND hit").alias("redundant"), total("fails = filter").alias("unique_fails"),
        total("NOT gone AND hit", "good").alias("good_lost"), total("NOT gone AND hit", "toxic").alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Interactions of the five filters on ``documents``, with the labels of what they lose."""
    return audit_filters(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
