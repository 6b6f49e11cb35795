"""Exact top-k search by inner product in M-trees.

Vectors get one more component that makes all of them equally long.  The
Euclidean distance to a query then falls as the inner product rises, and the
triangle inequality applies.  A tree has pages of vectors under routing nodes;
each knows its covering radius and the distances of its rows to its centre.
Many queries search a tree together.  Each first looks into the page nearest to
it, which gives it a k-th best score to beat.  Then all go through the tree, skip
whatever the stored distances rule out, and those that can't skip a page are
compared with its rows in one matrix product.

The vectors are dealt into blocks, each with a tree of its own; blocks of
queries search them in parallel, and the best of all trees are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.text_arrays import list_array

PAGE_SIZE, FANOUT = 512, 16
BLOCK_SIZE, QUERIES_PER_BLOCK = 25_000, 4_096
#: Scores held at once, so that a large page of equal rows takes no more memory than others.
SCORES_AT_ONCE = 1 << 22
#: Scores up to here are exact in floating point, which multiplies faster.
_EXACT = 2.0 ** 53


@dataclass
class Node:
    """A page of rows or, with children, a routing node."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    #: Distance to this centre of each row.
    distances: np.ndarray
    children: list[Node]


class MetricTree:
    """An M-tree over integer vectors."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        norms = (vectors.astype(float) ** 2).sum(axis=1)
        self.reach = float(norms.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.reach - norms)])
        self.root = self._build(np.arange(len(keys)), self.points.mean(axis=0) if len(keys) else np.zeros(1))

    def _build(self, rows: np.ndarray, centre: np.ndarray) -> Node:
        distances = np.linalg.norm(self.points[rows] - centre, axis=1)
        node = Node(centre, float(distances.max(initial=0)), rows, distances, [])
        if len(rows) <= PAGE_SIZE or node.radius == 0:
            return node
        # Centres far apart: each next one is the row farthest from those chosen.
        chosen, nearest = [int(distances.argmax())], np.full(len(rows), np.inf)
        closest = np.zeros(len(rows), int)
        for number in range(FANOUT):
            apart = np.linalg.norm(self.points[rows] - self.points[rows[chosen[-1]]], axis=1)
            closest[apart < nearest] = number
            nearest = np.minimum(nearest, apart)
            if nearest.max() == 0:
                break
            chosen.append(int(nearest.argmax()))
        node.children = [self._build(rows[closest == number], self.points[rows[chosen[number]]])
                         for number in range(closest.max() + 1)]
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Best:
        """The ``k`` best rows for each query, except those with its ``own`` key."""
        best = Best(own, k, self.vectors.dtype)
        lengths = (queries.astype(float) ** 2).sum(axis=1)
        points = np.column_stack([queries, np.zeros(len(queries))])
        slack = 1e-6 * (lengths + self.reach + 1)
        home = np.full(len(queries), -1)  # the first row of the page that a query looked into at first

        def limits(asked: np.ndarray) -> np.ndarray:
            """How far from each query a row can be and still reach its k-th best score."""
            return np.sqrt(np.maximum(0, lengths[asked] + self.reach - 2 * best.worst[asked] + slack[asked]))

        def compare(node: Node, asked: np.ndarray, away: np.ndarray) -> None:
            limit = limits(asked)
            rows = node.rows[(node.distances >= (away - limit).min()) & (node.distances <= (away + limit).max())]
            if node.radius == 0 and len(rows) > k:
                # Equal rows score the same, so only the smallest keys count, one more than k as a query skips its own.
                rows = rows[self.keys[rows] <= np.unique(self.keys[rows])[:k + 1][-1]]
            step = max(1, SCORES_AT_ONCE // max(1, len(rows)))
            for start in range(0, len(asked), step):
                some = asked[start:start + step]
                best.add(some, self.keys[rows], queries[some] @ self.vectors[rows].T)

        def visit(node: Node, asked: np.ndarray, away: np.ndarray, nearest_only: bool) -> None:
            if not node.children:
                if nearest_only:
                    home[asked] = node.rows[0]
                else:
                    new = home[asked] != node.rows[0]
                    asked, away = asked[new], away[new]
                if len(asked):
                    compare(node, asked, away)
                return
            apart = np.array([np.linalg.norm(points[asked] - child.centre, axis=1) for child in node.children])
            closest = apart.argmin(axis=0)
            for number in apart.mean(axis=1).argsort():
                child = node.children[number]
                near = closest == number if nearest_only else apart[number] - child.radius <= limits(asked)
                if near.any():
                    visit(child, asked[near], apart[number][near], nearest_only)

        if len(self.keys) and len(queries):
            away = np.linalg.norm(points - self.root.centre, axis=1)
            for nearest_only in (True, False):
                visit(self.root, np.arange(len(queries)), away, nearest_only)
        return best


class Best:
    """The ``k`` best keys and scores of each query so far, ties to smaller keys."""

    def __init__(self, own: np.ndarray, k: int, dtype: np.dtype):
        self.own, self.k = own, k
        self.query, self.keys, self.scores = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, dtype)
        #: The k-th best score of each query.
        self.worst = np.full(len(own), -np.inf)

    def add(self, asked: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``, a row for each query in ``asked`` and a column for each key."""
        other = keys != self.own[asked][:, None]
        least = self.worst[asked]
        if len(keys) > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(np.where(other, scores, -np.inf), -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & other)
        changed = np.zeros(len(self.own), bool)
        changed[asked[row]] = True
        again = changed[self.query]
        found = (np.append(self.query[again], asked[row]), np.append(self.keys[again], keys[column]),
                 np.append(self.scores[again], scores[row, column]))
        order = np.lexsort((found[1], -found[2], found[0]))
        query, keys, scores = (values[order] for values in found)
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.worst[query[rank == self.k - 1]] = scores[rank == self.k - 1]
        kept = rank < self.k
        self.query = np.append(self.query[~again], query[kept])
        self.keys = np.append(self.keys[~again], keys[kept])
        self.scores = np.append(self.scores[~again], scores[kept])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(vectors), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    sides = [table.column("vector").combine_chunks() for table in (rows, queries)]
    width = max([1, *(side.value_lengths().to_numpy().max() for side in sides if len(side))])
    vectors, asked = (_matrix(side, width) for side in sides)
    if len(vectors) and len(asked) and width * float(np.abs(vectors).max()) * float(np.abs(asked).max()) < _EXACT:
        vectors, asked = vectors.astype(float), asked.astype(float)
    tree = MetricTree(rows.column("vec_id").to_numpy(), vectors)
    ids = queries.column("vec_id").to_numpy()
    best = tree.search(asked, ids, k)
    order = np.argsort(best.query, kind="stable")
    lengths = np.bincount(best.query, minlength=len(ids))
    return pa.table({"query_id": ids, "vec_id": list_array(best.keys[order], lengths),
                     "score": list_array(best.scores[order].astype(np.int64), lengths)})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query row, itself excepted.

    Takes ``vec_id`` and ``vector`` (array of long); returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.  Ties go to the smaller id; fewer
    rows are returned if there are no more.  Rows without id or vector take no
    part, and shorter vectors count as ending in zeros.
    """
    rows = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = rows.where(is_query)
    blocks = max(1, -(-rows.count() // block_size))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    number = F.xxhash64("vec_id")

    def pairs(side: DataFrame, own: int, others: int, name: str, other: str) -> DataFrame:
        """Each row once for every block of the other side."""
        return (side.withColumn(name, F.pmod(number, F.lit(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    key = ["tree", "asked"]
    found = (pairs(rows, blocks, query_blocks, *key).groupBy(*key)
             .cogroup(pairs(queries, query_blocks, blocks, *reversed(key)).groupBy(*key))
             .applyInArrow(lambda a, b: _search_block(a, b, k),
                           "query_id long, vec_id array<long>, score array<long>"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.explode(F.arrays_zip("vec_id", "score")).alias("hit"))
            .select("query_id", "hit.vec_id", "hit.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down; vectors with odd components left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = scaled_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
