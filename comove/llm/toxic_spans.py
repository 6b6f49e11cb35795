"""Toxic spans and toxicity scores from a linear-chain conditional random field.

Two states, toxic and not, run along the words of a text.  A word speaks for
the toxic state by its spelling and its first letters, and neighbours pull each
other by transition weights.  Forward-backward gives each word's marginal
probability; their sum and share make the document's score, and runs of likely
words are the offending spans.

Labels only mark whole documents.  The words to learn from are labelled by the
fewest spellings and beginnings that explain the marked documents and hardly
occur in the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.llm.language_codes import fold
from comove.llm.sharing import share_model
from comove.llm.text_arrays import LOWER, SpanHasher, row_slices, small_batches, text_buffer, word_spans
from comove.session import run_dir

#: Labelled documents of each kind to fit the field to, at most.
SAMPLE_PER_LABEL = 1_000
#: Labels that every executor can hold: some 50 MB.
LABELS_TO_SEND = 1_500_000
TOXIC_FROM = 0.3
#: First bytes of a word that are features besides the whole word.
PREFIXES = (4, 5, 6, 7, 8)
#: A telling feature's share of clean documents is at most this part of its share of toxic ones.
CLEAN_SHARE = 0.02
#: How many features shall explain each toxic document, and how many such documents a further feature must help.
EXPLANATIONS, LEAST_GAIN = 3, 3
#: In training, chains start anew after so many words.
TRAINING_WORDS = 200
_NO_LETTERS = tuple(b for b in range(128) if not chr(b).isalpha())


def word_features(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher):
    """Starts, ends and number of words of each text, and their hashed features, a row for each word."""
    starts, ends, words = word_spans(data, offsets, _NO_LETTERS)
    cuts = [ends, *(np.minimum(starts + size, ends) for size in PREFIXES)]
    kinds = np.arange(len(cuts), dtype=np.uint64)
    return starts, ends, words, hasher.many(data, starts, cuts) + kinds


def distinct_features(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher):
    """The features of some texts, and each pair of a text and a feature that it has, once."""
    _, _, words, features = word_features(data, offsets, hasher)
    document = np.repeat(np.arange(len(words)), words)
    once = np.unique(features[:, 0] + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    kinds, feature = np.unique(features[once], return_inverse=True)
    pairs = np.unique(np.repeat(document[once], features.shape[1]) * len(kinds) + feature.ravel())
    return kinds, pairs // max(1, len(kinds)), pairs % max(1, len(kinds))


def count_features(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each ``feature`` is: ``toxic_docs``, ``clean_docs``.

    Features in the same toxic documents have the same ``mark``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(LOWER)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            marks = batch.column("mark").to_numpy(zero_copy_only=False)
            for first, last in row_slices(offsets, 1 << 20):
                kinds, document, feature = distinct_features(data[offsets[first]:offsets[last]],
                                                             offsets[first:last + 1] - offsets[first], hasher)
                inside = toxic[first:last][document]
                counts = [np.bincount(feature[inside], minlength=len(kinds)),
                          np.bincount(feature[~inside], minlength=len(kinds)),
                          np.bincount(feature[inside], marks[first:last][document[inside]], len(kinds)).astype(np.int64)]
                yield pa.record_batch([pa.array(kinds.view(np.int64)), *map(pa.array, counts)],
                                      ["feature", "toxic_docs", "clean_docs", "mark"])

    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)).alias("mark")
    return (labelled.select("text", "toxic", mark)
            .mapInArrow(run, "feature long, toxic_docs long, clean_docs long, mark long").groupBy("feature")
            .agg(*(F.sum(name).alias(name) for name in ("toxic_docs", "clean_docs", "mark"))))


def telling_features(labelled: DataFrame, toxic: int, clean: int) -> pa.Table:
    """Features that tell toxic documents, by their counts in all ``toxic`` and ``clean`` documents.

    A feature must be in so many toxic documents, and so few clean ones, that
    chance alone wouldn't single out any.  What this takes is a number of
    documents, not a share, so the words of a small language are found too.
    Of features in the same documents (a word and its beginning) one is taken.
    """
    seen = Observation()
    both = F.col("toxic_docs") + F.col("clean_docs")
    rare = F.col("clean_docs") * toxic <= CLEAN_SHARE * F.col("toxic_docs") * clean
    counts = (count_features(labelled).observe(seen, F.count("*").alias("kinds"))
              .where(rare & (F.col("toxic_docs") >= LEAST_GAIN)).checkpoint())
    chance = min(max(toxic / (toxic + clean), 1e-3), 0.999)
    # Chernoff's bound on the chance of so many toxic documents among those with the feature.
    surprise = F.col("toxic_docs") * F.log(F.col("toxic_docs") / both / chance) + F.when(
        F.col("clean_docs") > 0, F.col("clean_docs") * F.log(F.col("clean_docs") / both / (1 - chance))).otherwise(0)
    return (counts.where((F.col("toxic_docs") > chance * both) & (surprise >= math.log(10 * seen.get["kinds"] + 1)))
            .groupBy("mark", "toxic_docs").agg(F.min_by(F.struct("feature", "clean_docs"), "feature").alias("one"))
            .select("one.feature", "toxic_docs", "one.clean_docs").toArrow().sort_by("feature"))


def count_explained(labelled: DataFrame, features: np.ndarray, support: np.ndarray) -> DataFrame:
    """How many toxic documents each of the sorted ``features`` explains: ``feature`` and ``n``.

    A document is explained by those of its features that most toxic documents have.
    """
    shared = labelled.sparkSession.sparkContext.broadcast((features, support))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (features, support), hasher = shared.value, SpanHasher(LOWER)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for first, last in row_slices(offsets, 1 << 20):
                kinds, document, feature = distinct_features(data[offsets[first]:offsets[last]],
                                                             offsets[first:last + 1] - offsets[first], hasher)
                kinds = kinds.view(np.int64)
                place = np.minimum(np.searchsorted(features, kinds), len(features) - 1)
                known = (features[place] == kinds)[feature]
                document, place = document[known], place[feature[known]]
                order = np.lexsort((place, -support[place], document))
                document, place = document[order], place[order]
                best = place[np.arange(len(place)) - np.searchsorted(document, document) < EXPLANATIONS]
                found, counts = np.unique(best, return_counts=True)
                yield pa.record_batch([pa.array(features[found]), pa.array(counts)], ["feature", "n"])

    return (labelled.where("toxic > 0").select("text").mapInArrow(run, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")))


def explaining_features(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The few features that explain the toxic documents, sorted, and how much each speaks for the toxic state."""
    sizes = {row.toxic: row["count"] for row in labelled.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    telling = telling_features(labelled, toxic, clean) if toxic else None
    if not telling:
        return np.zeros(0, np.uint64), np.zeros(0)
    features, inside, outside = (telling.column(i).to_numpy() for i in range(3))
    explained = count_explained(labelled, features, inside).where(F.col("n") >= LEAST_GAIN).toArrow()
    chosen = np.isin(features, explained.column("feature").to_numpy())
    odds = np.log((inside + 0.5) / (toxic + 1)) - np.log((outside + 0.5) / (clean + 1))
    order = np.argsort(features[chosen].view(np.uint64))
    return features[chosen].view(np.uint64)[order], odds[chosen][order]


@dataclass
class Chain:
    """Weights of the field: of features for the toxic state, and of the transitions."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """What each word's features add to the toxic state."""
        if not len(self.features):
            return np.full(len(features), self.bias)
        seen = np.zeros(1 << 20, bool)
        seen[self.features >> np.uint64(44)] = True
        score = np.full(len(features), self.bias)
        for column in features.T:
            maybe = np.flatnonzero(seen[column >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.features, column[maybe]), len(self.features) - 1)
            found = self.features[place] == column[maybe]
            score[maybe[found]] += self.weights[place[found]]
        return score

    def marginals(self, score: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for each word, by forward-backward on all texts side by side."""
        return forward_backward(np.exp(np.clip(score, -30, 30)), words, np.exp(self.moves))[0]

    def document_scores(self, chance: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Toxicity of each text from its words' marginals."""
        sums = np.append(0, np.cumsum(chance))
        ends = np.append(0, np.cumsum(words))
        return 1 / (1 + np.exp(-(evidence(sums[ends[1:]] - sums[ends[:-1]], words) @ self.document)))


def evidence(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score is made of: a constant, the expected number and the share of toxic words."""
    return np.stack([np.ones(len(words)), np.log(toxic_words + 0.05), np.log(toxic_words / (words + 1) + 1e-3)], axis=1)


def forward_backward(odds: np.ndarray, words: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic state and, per word, those of both it and the word before being toxic.

    ``odds`` are the emissions' odds, ``moves[a, b]`` the weight of state b after a.
    Texts advance together, one word a step, longest first.
    """
    order = np.argsort(-words, kind="stable")
    begins, lengths = (np.cumsum(words) - words)[order], words[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    ahead, behind = np.empty(len(odds)), np.ones(len(odds))
    state = None
    for step in range(longest):
        at = begins[:active[step]] + step
        if state is None:
            state = odds[at]
        else:
            state = state[:len(at)]
            state = odds[at] * (moves[0, 1] + state * moves[1, 1]) / (moves[0, 0] + state * moves[1, 0])
        ahead[at] = state
    state = np.zeros(0)
    for step in range(longest - 1, 0, -1):
        at = begins[:active[step]] + step
        state = np.concatenate([state, np.ones(len(at) - len(state))]) * odds[at]
        state = (moves[1, 0] + moves[1, 1] * state) / (moves[0, 0] + moves[0, 1] * state)
        behind[at - 1] = state
    chance = ahead * behind
    both = np.zeros(len(odds))
    later = np.ones(len(odds), bool)
    later[begins[lengths > 0]] = False
    later = np.flatnonzero(later)
    before, now = ahead[later - 1], odds[later] * behind[later]
    weight = before * moves[1, 1] * now
    both[later] = weight / (moves[0, 0] + moves[0, 1] * now + before * moves[1, 0] + weight)
    return chance / (1 + chance), both


def fit(texts: pa.Array, toxic: np.ndarray, telling: np.ndarray, odds: np.ndarray, steps: int = 60) -> Chain:
    """Learn the field from labelled documents by gradient ascent on the tags' likelihood.

    ``odds`` are the log odds of the toxic state for words with each of the
    ``telling`` features; they hold for all documents and are kept.
    """
    data, offsets = text_buffer(texts)
    _, _, words, features = word_features(data, offsets, SpanHasher(LOWER))
    document = np.repeat(np.arange(len(words)), words)
    column, active = _active(features, telling)
    tagged = np.zeros(len(features), bool)
    tagged[column[toxic[document[column]]]] = True
    bias, moves = -4.0, np.zeros((2, 2))
    place = np.arange(len(features)) - np.repeat(np.cumsum(words) - words, words)
    first = place % TRAINING_WORDS == 0
    chains = np.diff(np.append(np.flatnonzero(first), len(features)))
    seen_both = (tagged[1:] & tagged[:-1] & ~first[1:]).sum()

    def scores() -> np.ndarray:
        score = np.full(len(features), bias)
        np.add.at(score, column, odds[active] - bias)
        return score

    for step in range(steps):
        rate = 4.0 / (1 + step / 20)
        chance, both = forward_backward(np.exp(np.clip(scores(), -30, 30)), chains, np.exp(moves))
        bias += rate * (tagged - chance).sum() / (tagged.sum() + chance.sum() + 1)
        moves[1, 1] += rate * (seen_both - both.sum()) / (seen_both + both.sum() + 10)
    chain = Chain(telling, odds - bias, bias, moves, np.zeros(3))
    toxic_words = np.bincount(document, chain.marginals(scores(), words), minlength=len(words))
    chain.document = _logistic(evidence(toxic_words, words), toxic)
    return chain


def _active(features: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and a feature of ``telling`` that it has."""
    if not len(telling):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(telling, features), len(telling) - 1)
    word, kind = np.nonzero(telling[place] == features)
    return word, place[word, kind]


def _logistic(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - chance) - 0.1 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def train(labelled: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Chain:
    """Learn from labelled documents (``doc_id``, ``text``, ``toxic``).

    Toxic words are found by their counts in all of them.  How words pull each
    other and make a document's score is fitted to up to ``sample_per_label``
    toxic and as many clean documents, those with the lowest hash of ``doc_id``.
    Rows without a label are left out; without a toxic document no word counts
    as toxic.
    """
    labels = labelled.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = [labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label)
              for value in (0, 1)]
    keys = [row.doc_id for row in chosen[0].union(chosen[1]).select("doc_id").distinct().collect()]
    sample = labelled.where(F.col("doc_id").isin(keys) & F.col("toxic").isNotNull())
    table = sample.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = table.column("text").combine_chunks()
    telling, odds = explaining_features(labelled.where("toxic is not null and doc_id is not null"))
    return fit(texts, table.column("toxic").to_numpy().astype(float) > 0, telling, odds)


def score_toxicity(docs: DataFrame, chain: Chain, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score`` (0 to 1) and toxic ``spans`` of every whole text, after the columns to ``carry``.

    Spans are character offsets, end excluded, of runs of words that are more
    likely toxic than not.  Null and empty texts have a score but no span.
    """
    shared = share_model(docs.sparkSession, chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, hasher = shared(), SpanHasher(LOWER)
        for batch, data, offsets in small_batches(batches, "_text", 1 << 20):
            starts, ends, words, features = word_features(data, offsets, hasher)
            chance = chain.marginals(chain.emissions(features), words)
            spans, per_text = toxic_runs(data, offsets, starts, ends, words, chance > 0.5)
            pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
            yield pa.record_batch({name: batch.column(name) for name in carry} | {
                "score": chain.document_scores(chance, words),
                "spans": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)).astype(np.int32)), pairs)})

    found = StructType.fromDDL("score double, spans array<struct<start: long, end: long>>")
    return (docs.select(*carry, F.col("text").alias("_text"))
            .mapInArrow(run, StructType(docs.select(*carry).schema.fields + found.fields)))


def toxic_runs(data, offsets, starts, ends, words, toxic) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of runs of toxic words, and the runs of each text."""
    at = np.flatnonzero(toxic)
    text = np.searchsorted(np.cumsum(words), at, side="right")
    opens = np.ones(len(at), bool)
    opens[1:] = (np.diff(at) != 1) | (np.diff(text) != 0)
    closes = np.append(opens[1:], True)[:len(at)]
    inner = np.append(0, np.cumsum((data & 0xC0) == 0x80)) if len(at) else np.zeros(1, np.int64)
    places = np.stack([starts[at[opens]], ends[at[closes]]], axis=1)
    begin = offsets[text[opens]][:, None]
    spans = places - begin - (inner[places] - inner[begin]) if len(at) else places
    return spans, np.bincount(text[opens], minlength=len(words))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Chain:
    """Learn from labelled documents outside the held-out fold.

    Up to ``LABELS_TO_SEND`` labels are sent to the texts; more of them meet in a shuffle.
    """
    folder = run_dir(docs.sparkSession, "toxicity") + "/labels"
    known = labels.where(~fold(2)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known.where("doc_id is not null and toxic is not null").write.parquet(folder)
    known = docs.sparkSession.read.parquet(folder)
    few = known.count() <= LABELS_TO_SEND
    return train(docs.select("doc_id", "text").join(F.broadcast(known) if few else known, "doc_id"))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three folds of four; ``held_out`` marks the fourth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    chain = toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs, chain).select(
        "doc_id", fold(2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")
