"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, linear
in hashed byte n-grams, tells the languages with a 1 there from the others.
Decoding picks the language whose codeword loses least against all bit
margins, each weighted by how reliable its classifier was in training.  A text
that lies about as near to a second codeword is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.llm.sharing import share_model
from comove.llm.text_arrays import row_slices, text_buffer

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
UNDETERMINED = "und"
#: How far the runner-up's loss must exceed the winner's.
CLEAR_MARGIN = 0.5
#: Texts of each language to learn from, about; all if there are fewer.
TEXTS_PER_LANGUAGE = 5_000
_LETTERS = np.where([b >= 0x80 or 0x61 <= b <= 0x7A for b in range(256)], np.arange(256), 0x20).astype(np.uint32)


def fold(fold_number: int, column: str = "doc_id", folds: int = 4) -> Column:
    """Whether a row lies in a fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold_number


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case texts, all orders of one place together, and the places of each text.

    Bytes that are no letters count as spaces; places inside a run of them are left out.
    """
    letters = _LETTERS[data]
    before = [np.roll(letters, k) for k in range(1, max(ORDERS))]
    for k, earlier in enumerate(before, 1):
        for step in range(k):  # what lies before a text counts as spaces
            places = offsets[:-1] + step
            earlier[places[places < offsets[1:]]] = 0x20
    keep = np.flatnonzero((letters != 0x20) | (before[0] != 0x20))
    hashed, grams = letters[keep], []
    for order in range(2, max(ORDERS) + 1):
        hashed = hashed * np.uint32(0x01000193) + before[order - 2][keep]
        if order in ORDERS:
            mixed = (hashed ^ np.uint32(order)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            grams.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(16))
    return np.stack(grams, axis=1), np.diff(np.searchsorted(keep, offsets))


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each language (``lang``) has each n-gram bucket in ``text``: ``lang``, ``bucket``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            data, offsets = text_buffer(batch.column("text"))
            for first, last in row_slices(offsets, 1 << 20):
                grams, places = gram_buckets(data[offsets[first]:offsets[last]],
                                             offsets[first:last + 1] - offsets[first])
                spoken = np.repeat(languages[first:last], places)
                for language in set(languages[first:last]):
                    found = np.bincount(grams[spoken == language].ravel(), minlength=BUCKETS)
                    counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            buckets = np.flatnonzero(found)
            yield pa.record_batch({"lang": pa.array([language] * len(buckets), pa.string()),
                                   "bucket": pa.array(buckets, pa.int32()), "n": pa.array(found[buckets], pa.int64())})

    counted = labelled.select("lang", F.lower("text").alias("text")).mapInArrow(run, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; up to 7 languages get every useful split."""
    if languages < 3:
        return np.where(np.arange(languages)[:, None] == 0, 1.0, -1.0)
    if languages <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, float).T
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(languages)))
    drawn = [rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(200)]
    return max(drawn, key=lambda code: -(code @ code.T - bits * np.eye(languages)).max())


class CodeModel:
    """Bit classifiers over n-gram buckets and the codewords they are decoded with."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = np.array(languages + [UNDETERMINED], object)
        self.code = codewords(len(languages))
        rates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
        ones, zeros = (self.code > 0).astype(float), (self.code < 0).astype(float)
        self.weights = np.log(ones.T @ rates / ones.sum(axis=0)[:, None])
        self.weights -= np.log(zeros.T @ rates / np.maximum(zeros.sum(axis=0), 1)[:, None]) if len(languages) > 1 else 0
        self.weights = self.weights.T.astype(np.float32)
        # A bit counts by the worst margin with which its classifier tells the languages' own n-grams.
        margins = rates @ self.weights * self.code
        self.trust = np.maximum(margins.min(axis=0), 1e-3)
        self.trust /= self.trust.sum()

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, score and ambiguity of each text."""
        grams, places = gram_buckets(data, offsets)
        votes = np.zeros((len(grams) + 1, self.weights.shape[1]), np.float32)
        for order in range(grams.shape[1]):
            votes[:-1] += self.weights.take(grams[:, order].astype(np.intp), axis=0)
        sums = np.add.reduceat(votes, np.cumsum(places) - places, axis=0)
        margins = np.where(places[:, None], sums, 0) / np.sqrt(places + 1)[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        best = loss.argmin(axis=1)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        ranked = np.sort(loss, axis=1)
        near = ranked[:, 1] < CLEAR_MARGIN + ranked[:, 0] if len(ranked.T) > 1 else np.zeros(len(best), bool)
        return best, 1 / chance.sum(axis=1), near


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> CodeModel | None:
    """Learn from about ``texts_per_language`` texts of each ``lang``; None if there are none.

    Texts are chosen by a hash of ``doc_id``.  What reaches the driver is at
    most one count per language and bucket.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map([F.lit(x) for lang, size in sizes.items() for x in (lang, texts_per_language / size)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    counts = count_grams(labelled.where(drawn < share[F.col("lang")])).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts.lang.unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts.lang), counts.bucket] = counts.n
    return CodeModel(languages, table)


def identify(docs: DataFrame, model: CodeModel | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every whole text, after the columns to ``carry``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model.
    """
    shared = share_model(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            data, offsets = text_buffer(batch.column("_lowered"))
            for first, last in row_slices(offsets, 1 << 20):
                readable = batch.column("_readable").slice(first, last - first).to_numpy(zero_copy_only=False)
                best, score, near = model.predict(data[offsets[first]:offsets[last]],
                                                  offsets[first:last + 1] - offsets[first])
                best = np.where(readable, best, len(model.languages) - 1)
                found = {"lang_pred": pa.array(model.languages[best], pa.string()),
                         "score": np.where(readable, score, 0.0), "ambiguous": near & readable}
                yield pa.record_batch({name: batch.column(name).slice(first, last - first) for name in carry} | found)

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = "lang_pred string, score double, ambiguous boolean"
    if model is None:
        return docs.select(*carry, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("ambiguous"))
    return (docs.select(*carry, F.lower("text").alias("_lowered"), readable.alias("_readable"))
            .mapInArrow(run, StructType(docs.select(*carry).schema.fields + StructType.fromDDL(found).fields)))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three folds of four; ``held_out`` marks the fourth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs, train(docs.where(~fold(2))))
    return found.select("doc_id", fold(2).alias("held_out"), "lang_pred", "score", "ambiguous")
