"""How the words of each source differ from those of the other sources of its language.

Terms are counted per source in one pass over the texts.  The counts of a
language form a matrix of sources by terms in which most cells are zero.  It is
cut into strips of terms, one task each, and a quadtree over a strip marks the
quadrants that hold any count.  All pairs of sources descend it together: where
neither has a count, all terms cost the same, so one multiplication prices the
quadrant; only cells with a count are visited.

All shares and divergences are whole numbers of billionths, computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.text_arrays import LOWER, SpanHasher, ragged_take, small_batches, word_spans
from comove.session import run_dir

#: Bytes between terms: all of ASCII but the letters.
NO_TERM = tuple(byte for byte in range(0x80) if not chr(byte).isalpha())
#: Cells with a count that one task gets, about, and cells of the matrix that it holds at a time.
STRIP_CELLS, TILE_CELLS = 200_000, 1 << 19
#: Combinations of two source quadrants and a term quadrant that are looked at together.
TOGETHER = 200_000
RESULT = "lang string, source string, part string, item string, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term``, its occurrences ``n`` and its documents ``docs``, in parts to be added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(LOWER)
        for batch, data, offsets in small_batches(batches):
            starts, ends, per_text = word_spans(data, offsets, NO_TERM)
            _, sample, term = np.unique(hasher(data, starts, ends), return_index=True, return_inverse=True)
            lengths = (ends - starts)[sample]
            letters = LOWER[ragged_take(data, starts[sample], lengths)]
            places = np.append(0, np.cumsum(lengths)).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(sample), pa.py_buffer(places), pa.py_buffer(letters))
            langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            size = max(len(sample), 1)
            in_text, n = np.unique(np.repeat(np.arange(len(per_text)), per_text) * size + term, return_counts=True)
            found, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, place, n)
            lang, source = np.divmod(found // size, max(len(sources.dictionary), 1))
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source)),
                "term": terms.take(pa.array(found % size)), "n": pa.array(total),
                "docs": pa.array(np.bincount(place, minlength=len(found)).astype(np.int64))})

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 · part / whole), by long division, so no product outgrows 64 bits."""
    share, rest = np.divmod(part, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class CountTree:
    """Quadtree over a matrix: level k tells which squares of 2^k cells a side hold a count."""

    def __init__(self, counts: np.ndarray):
        self.rows, self.columns = counts.shape
        self.levels = [counts > 0]
        while max(self.levels[-1].shape) > 1:
            filled = self.levels[-1]
            filled = np.pad(filled, [(0, side % 2) for side in filled.shape])
            self.levels.append(filled[::2, ::2] | filled[1::2, ::2] | filled[::2, 1::2] | filled[1::2, 1::2])

    def pair_sums(self, shares: np.ndarray, without: np.ndarray) -> np.ndarray:
        """Divergence of every row from every other, added up over the columns.

        ``shares`` has each cell's share and ``without`` each row's share of a term it lacks.
        """
        exact = np.zeros((self.rows, self.rows), np.int64)
        empty = [np.zeros((len(filled), len(filled)), np.int64) for filled in self.levels]
        inner = np.stack(np.meshgrid((0, 1), (0, 1), (0, 1), indexing="ij"), -1).reshape(1, 8, 3)
        # Pairs of row quadrants, each with a column quadrant.
        waiting = [(len(self.levels) - 1, np.zeros((1, 3), np.int64))]
        while waiting:
            level, nodes = waiting.pop()
            a, b, column = nodes.T
            counted = self.levels[level][a, column] | self.levels[level][b, column]
            width = np.minimum(self.columns - (column << level), 1 << level)
            np.add.at(empty[level], (a[~counted], b[~counted]), width[~counted])
            if level == 0:
                a, b, column = nodes[counted].T
                np.add.at(exact, (a, b), divergence(shares[a, column], shares[b, column]))
                continue
            rows, columns = self.levels[level - 1].shape
            nodes = (2 * nodes[counted][:, None] + inner).reshape(-1, 3)
            nodes = nodes[(nodes[:, :2] < rows).all(axis=1) & (nodes[:, 2] < columns)]
            waiting += [(level - 1, part) for part in np.array_split(nodes, len(nodes) // TOGETHER + 1)]
        terms = empty.pop()  # without a count in both rows: each quadrant's number holds for all rows in it
        for more in reversed(empty):
            terms = np.repeat(np.repeat(terms, 2, 0), 2, 1)[:len(more), :len(more)] + more
        return exact + terms * divergence(without[:, None], without)


def _compare_strip(keep: int):
    """Pair sums and the most typical terms of each source, over the terms of one strip."""
    def run(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
        sources, kept = groups["source"].combine_chunks(), groups["n_terms"].to_numpy()
        totals = groups["n"].to_numpy() + kept
        n, found = len(sources), [pa.table({"source": sources[:0], "part": sources[:0], "item": sources[:0],
                                            "value": pa.array([], pa.int64())})]
        pairs = np.zeros((n, n), np.int64)
        step = max(1, TILE_CELLS // n)
        for first in range(0, len(terms), step):
            tile = terms.slice(first, step).combine_chunks()
            cells = tile["cells"].combine_chunks()
            inside = cells.flatten()
            column = np.repeat(np.arange(len(tile)), np.diff(cells.offsets.to_numpy()))
            counts = np.zeros((n, len(tile)), np.int64)
            counts[pc.index_in(inside.field("source"), sources).to_numpy(), column] = inside.field("n").to_numpy()
            shares = billionths(counts + 1, totals[:, None])
            pairs += CountTree(counts).pair_sums(shares, billionths(np.ones_like(totals), totals))
            overall = billionths(counts.sum(axis=0) + 1, totals.sum() - kept.sum() + kept[0])
            values = np.where((counts > 0) & (shares > overall), divergence(shares, overall), -1)
            least = np.partition(values, -keep, axis=1)[:, -keep] if len(tile) > keep else np.zeros(n, np.int64)
            row, column = np.nonzero(values >= np.maximum(least, 0)[:, None])
            found.append(pa.table({"source": sources.take(pa.array(row)), "part": pa.array(["term"] * len(row), pa.string()),
                                   "item": tile["term"].combine_chunks().take(pa.array(column)),
                                   "value": values[row, column]}))
        if len(terms):
            row, other = np.nonzero(~np.eye(n, dtype=bool))
            found.append(pa.table({"source": sources.take(pa.array(row)), "part": pa.array(["pair"] * len(row), pa.string()),
                                   "item": sources.take(pa.array(other)), "value": pairs[row, other]}))
        result = pa.concat_tables(found)
        return result.add_column(0, "lang", pa.array([key[0].as_py()] * len(result), pa.string()))
    return run


def divergence_audit(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each source, the other sources of its language and its most typical terms.

    A term is a run of letters and non-ASCII characters, with A-Z in lower
    case; a language keeps those in at least ``min_docs`` of its documents.
    Part 'pair' has every other source with the divergence of this source's
    shares from its own, part 'term' the ``top_terms`` terms that are more
    frequent here than in the language.  Null texts, languages and sources are
    read as empty; sources without terms take part, repeated rows count each,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                         for name in ("text", "lang", "source")))
    folder = run_dir(spark, "divergence") + "/terms"
    (count_terms(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("cells"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= min_docs).drop("docs").write.parquet(folder))
    terms = spark.read.parquet(folder)
    n_cells = terms.agg(F.sum(F.size("cells"))).first()[0] or 0
    strips = n_cells // STRIP_CELLS + 1
    sums = terms.select("lang", F.inline("cells")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
              .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").na.fill(0).checkpoint())
    in_strip = terms.withColumn("strip", F.pmod(F.xxhash64("term"), F.lit(strips)).cast("int"))
    each_strip = groups.withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))
    found = (in_strip.groupBy("lang", "strip").cogroup(each_strip.groupBy("lang", "strip"))
             .applyInArrow(_compare_strip(top_terms), RESULT))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    # A pair's strips add up; a term lies in one strip.
    values = found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of ``documents`` lie apart, and by which words."""
    return divergence_audit(spark.read.parquet(f"{tables}/documents.parquet"))
