"""Join of documents whose word five-grams overlap, by MinHash banding.

Each document has several signatures, and meets those that share the beginning
of one.  How long that beginning is follows from the similarity threshold: it is
the longest one with which a pair at the threshold still meets with the target
recall.  Documents that meet, directly or through others, form a candidate
group, in which every pair is verified exactly.

Documents with the same set of five-grams are represented by one of them.  A
shared beginning or a group of any size costs rows in proportion to its members: nodes
link members to their first one, and large groups are verified in pairs of
blocks that only return each document's number of links and its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.text_arrays import SpanHasher, list_array, mix, row_slices, text_buffer, word_spans
from comove.operators.components import connected_components
from comove.session import shared_dir

WORDS, SIMILARITY = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 24, 12, 0.999
#: Documents of a candidate group that are compared with each other in one task.
BLOCK = 400


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity still meet with the target recall."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, size: int = WORDS,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their number in each text; a shorter text is one run."""
    starts, ends, words = word_spans(data, offsets)
    hashes = np.append(hasher(data, starts, ends), np.zeros(size, np.uint64))
    runs = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    first = np.repeat(np.cumsum(words) - words - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    left = np.repeat(np.minimum(words, size), runs)
    total = np.zeros(len(first), np.uint64)
    for place in range(size):
        word = hashes[first + place] * (place < left)
        total = total * np.uint64(0xC4CEB9FE1A85EC53) + word
    return mix(total), runs


def forest_keys(found: np.ndarray, runs: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """For each text with shingles, the hashed prefix of its signature in every tree."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    begins = (np.cumsum(runs) - runs)[runs > 0]
    factors = np.random.default_rng(11).integers(0, 1 << 31, (trees, length), np.uint32) * 2 + 1
    keys = np.zeros((len(begins), trees), np.uint64)
    for tree in range(trees):
        for factor in factors[tree]:
            least = np.minimum.reduceat(short * factor, begins) if len(begins) else short
            keys[:, tree] = mix(keys[:, tree] + least + np.uint64(tree + 1))
    return keys


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, a key that is equal for equal sets of shingles, and the forest ``keys`` (none without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for first, last in row_slices(offsets, 1 << 19):
                found, runs = shingles(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first],
                                       hasher)
                text = np.repeat(np.arange(last - first), runs)
                order = np.lexsort((found, text))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(found[order]) != 0) | (np.diff(text[order]) != 0)
                found, runs = found[order][new], np.bincount(text[order][new], minlength=last - first)
                content = np.zeros((2, last - first), np.uint64)
                if len(found):
                    begins = (np.cumsum(runs) - runs)[runs > 0]
                    content[0, runs > 0] = np.add.reduceat(found, begins)
                    content[1, runs > 0] = np.add.reduceat(mix(found + np.uint64(1)), begins)
                keys = forest_keys(found, runs, length)
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first),
                                       *(pa.array(part.view(np.int64)) for part in content),
                                       list_array(keys.view(np.int64).ravel(), np.where(runs > 0, TREES, 0))],
                                      ["doc_id", "content", "content2", "keys"])

    return (docs.select("doc_id", F.lower("text").alias("text"))
            .mapInArrow(run, "doc_id long, content long, content2 long, keys array<long>"))


def candidate_groups(representatives: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents that share a trie node with another one."""
    places = representatives.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    nodes = places.groupBy("tree", "key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
    met = places.join(nodes.where("members > 1"), ["tree", "key"]).where("doc_id <> hub")
    return connected_components(met.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))


def _linked(ids: np.ndarray, copies: np.ndarray, texts: pa.Array, side: np.ndarray, similarity: float,
            ) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each text, and the smallest id that it is connected with.

    ``side`` is 0 or 1; if both occur, only pairs of both sides count.
    """
    data, offsets = text_buffer(texts)
    found, runs = shingles(data, offsets, SpanHasher())
    text = np.repeat(np.arange(len(ids)), runs)
    kinds, kind = np.unique(found, return_inverse=True)
    pairs = np.unique(kind * len(ids) + text)
    kind, text = pairs // len(ids), pairs % len(ids)
    sizes = np.bincount(text, minlength=len(ids))
    shared = np.bincount(kind, minlength=len(kinds)) > 1
    column = (np.cumsum(shared) - 1)[kind[shared[kind]]]
    text = text[shared[kind]]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        begin, end = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((len(ids), 4096), np.float32)
        has[text[begin:end], column[begin:end] - first] = 1
        common += has @ has.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(near, False)
    if side.any() and not side.all():
        near &= side[:, None] != side
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            return near @ copies, label
        label = least


def verify_groups(groups: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Compare all documents of each group: ``doc_id``, its ``links`` and a smaller ``peer`` of its class.

    Takes ``component``, ``doc_id``, ``copies``, ``text`` and the group's
    ``size``.  A group of more than ``block`` documents is split, and each pair
    of its blocks is one task's work.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    rows = (groups.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
            .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "copies", "text"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, side = (table.column(name).to_numpy() for name in ("doc_id", "copies", "side"))
        links, peers = _linked(ids, copies, table.column("text").combine_chunks(), side, similarity)
        return pa.table({"doc_id": ids, "links": links.astype(np.int64), "peer": peers})

    return rows.groupBy("component", "low", "high").applyInArrow(compare, "doc_id long, links long, peer long")


def join_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if their sets of lower-case word five-grams have a
    Jaccard similarity of ``similarity`` or more.  Returns ``doc_id``,
    ``class_id`` (the smallest id among all documents connected by links) and
    ``links``.  A text of fewer words is one gram; texts without words, null
    ones included, are alike.  Rows without ``doc_id`` are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = signatures(docs, prefix_length(similarity)).checkpoint()
    content = ["content", "content2"]
    kept = signed.groupBy(*content).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    kept = kept.join(signed.select("doc_id", "keys").dropDuplicates(["doc_id"]), "doc_id")
    groups = candidate_groups(kept)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = (groups.withColumnRenamed("node", "doc_id").join(sizes, "component")
               .join(kept.select("doc_id", "copies"), "doc_id"))
    texts = docs.select("doc_id", F.lower("text").alias("text")).dropDuplicates(["doc_id"])
    verified = verify_groups(members.join(texts, "doc_id"), similarity).checkpoint()
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("peer").alias("a"), F.col("doc_id").alias("b")))
    found = (kept.join(links, "doc_id", "left").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select(*content, F.coalesce("component", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("doc_id", *content).join(found, content).select("doc_id", "class_id", "links")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near copies and number of near copies of every document."""
    return join_similar(spark.read.parquet(f"{tables}/documents.parquet"))
