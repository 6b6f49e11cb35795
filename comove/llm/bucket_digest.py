"""Short fingerprints by which similar documents can be told without their texts.

A digest counts hashed byte triplets of a text in buckets and keeps only the
quartile in which each bucket's count lies, together with the text's length on
a logarithmic scale.  The bytes of a triplet stand some places apart: adjacent
bytes mostly tell the language, while spread ones follow the wording.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.id_ranges import range_bounds, range_number
from comove.llm.text_arrays import row_slices, text_buffer

BUCKETS = 1024
TRIPLET = (0, 3, 7)
LENGTH_STEPS = 8
#: Most that length may add to a difference, and what each step of it adds.
LENGTH_LIMIT, LENGTH_COST = 256, 16
_QUARTERS = tuple(BUCKETS * k // 4 - 1 for k in (1, 2, 3))


def quartile_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length code of each text and quartile (0 to 3) of each of its buckets.

    Texts shorter than a triplet count as if zero bytes followed them.
    """
    data, offsets = text_buffer(texts)
    sizes, reach = np.diff(offsets), TRIPLET[-1]
    codes = np.zeros((len(sizes), BUCKETS), np.uint8)
    for first, last in row_slices(offsets, 1 << 21):
        size = np.maximum(sizes[first:last] - reach, np.minimum(sizes[first:last], 1))
        part = np.append(data[offsets[first]:offsets[last]], np.zeros(reach, np.uint8)).astype(np.uint32)
        text = np.repeat(np.arange(last - first), size)
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(offsets[first:last] - offsets[first] - (ends - size), size)
        inside = np.repeat(offsets[first + 1:last + 1] - offsets[first], size)
        hashed = part[at]
        for place, factor in zip(TRIPLET[1:], (0x9E3779B1, 0x85EBCA77)):
            hashed = hashed * np.uint32(factor) + np.where(at + place < inside, part[at + place], np.uint32(0))
        hashed *= np.uint32(0xC2B2AE3D)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        buckets = text * BUCKETS + (hashed >> np.uint32(32 - BUCKETS.bit_length() + 1))
        for row in range(0, last - first, 512):
            begin, end = np.searchsorted(text, (row, row + 512))
            rows = min(512, last - first - row)
            counts = np.bincount(buckets[begin:end] - row * BUCKETS, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
            ranked = np.sort(counts.astype(np.int32), axis=1)
            for quarter in _QUARTERS:
                codes[first + row:first + row + rows] += counts > ranked[:, quarter, None]
    return np.round(LENGTH_STEPS * np.log2(sizes + 1)).astype(np.int16), codes


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """1 less the difference of two digests as a share of the largest possible one."""
    apart = np.abs(one[1].astype(np.int8) - other[1].astype(np.int8)).sum(axis=1, dtype=np.int64)
    length = np.minimum(np.abs(one[0].astype(np.int64) - other[0]) * LENGTH_COST, LENGTH_LIMIT)
    return 1 - (apart + length) / (3 * BUCKETS + LENGTH_LIMIT)


def digest_text(codes: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Digests as hexadecimal text: two bytes of length, then two bits a bucket."""
    bits = codes[1].reshape(len(codes[0]), -1, 4) << np.array([6, 4, 2, 0], np.uint8)
    packed = np.bitwise_or.reduce(bits, axis=2)
    return [int(size).to_bytes(2, "big").hex() + row.tobytes().hex() for size, row in zip(codes[0], packed)]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; a null text is empty, equal texts have equal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quartile_codes(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(digest_text(codes), pa.string())],
                                  ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in descending order; the last one, not ``own``, only follows the one before it."""
    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            rows = list(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                            part.column("own").to_pylist()))
            rows = ([held] if held else []) + rows
            held = rows[-1]
            count = sum(own for _, _, own in rows[:-1])
            if count:
                yield _compared(rows[:count + 1])


def _compared(rows: list[tuple[int, str, bool]]) -> pa.RecordBatch:
    texts = [text for _, text, _ in rows]
    edited = [text[:len(text) - len(text) // 2] + later[:len(text) // 2] for text, later in zip(texts, texts[1:])]
    codes, changed = quartile_codes(pa.array(texts, pa.string())), quartile_codes(pa.array(edited, pa.string()))
    own, later = tuple(x[:-1] for x in codes), tuple(x[1:] for x in codes)
    return pa.record_batch({
        "doc_id": pa.array([key for key, _, _ in rows[:-1]], pa.int64()),
        "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": digest_text(own), "edited_fingerprint": digest_text(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, later),
    })


def compare_with_edits(docs: DataFrame, documents_per_range: int = 10_000) -> DataFrame:
    """How far fingerprints follow a text whose second half is replaced, against an unrelated text.

    The replacement is the beginning of the next document in descending order
    of ``doc_id``; after the last one comes the first.  Null texts are empty, a
    null id is the lowest.  Documents move once, to the range of their ids; the
    highest of each range also goes to the range above, whose last row needs it.
    """
    bounds = range_bounds(docs, documents_per_range)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    highest = docs.agg(F.max("doc_id")).first()[0]
    follows = rows.where(F.col("doc_id").isin([*bounds, highest]))
    if highest is None:
        follows = rows.limit(1)
    after = F.when(F.col("doc_id") == highest, 0).otherwise(range_number(bounds) + 1)
    return (rows.withColumns({"own": F.lit(True), "part": range_number(bounds)})
            .union(follows.withColumns({"own": F.lit(False), "part": F.coalesce(after, F.lit(0))}))
            .repartitionById(len(bounds) + 1, "part")
            .sortWithinPartitions(F.desc("own"), F.desc_nulls_last("doc_id"))
            .select("doc_id", "text", "own")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return compare_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
