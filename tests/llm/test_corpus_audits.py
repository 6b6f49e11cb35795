"""Exact packing, source divergence and filter interactions against plain versions, on small rows with odd ones."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from comove.llm import complement_packing, filter_interactions, source_divergence
from comove.llm.text_arrays import SpanHasher
from comove.llm.tokenizer_files import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, length string, part string, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: nulls, empty and long texts, copies, odd characters, repeated rows, and clashing columns."""
    rng = random.Random(11)
    words = ["the", "The", "été", "ÉTÉ", "naïve", "don't", "AB", "x" * 40, "x" * 39 + "y", "#1", "日本", "a-b", "q\x00", "q", "½"]
    texts = [None, "", "  ", "one", "one", "A&B", "ÀB C", *(" ".join(rng.choices(words, k=rng.choice([3, 30, 300])))
                                                          for _ in range(60))]
    texts += texts[10:25] + ["long " * 9000]
    found = [(i * 7 % 1000 - 5, text, rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "c", None, "d"]), "?", None, 0.5)
             for i, text in enumerate(texts)]
    return [*found, (5000, "# only symbols 1 2 3", "xx", "lonely", "?", None, 0.5), (None, "one", "en", "a", "?", None, 0.5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_plans_use_every_piece_once_and_waste_little():
    rng = np.random.default_rng(12)
    for lengths in (np.zeros(0, int), np.full(9, 64), rng.integers(1, 65, 3000), rng.integers(20, 35, 500), rng.integers(1, 4, 999)):
        counts = np.bincount(lengths, minlength=65)
        plan, used = complement_packing.plan_sequences(counts), Counter()
        for combination, times in plan:
            assert sum(combination) <= 64 and times > 0
            used.update({length: n * times for length, n in Counter(combination).items()})
        assert all(used[length] == n for length, n in enumerate(counts.tolist()))
    sequences = sum(times for _, times in complement_packing.plan_sequences(np.bincount(rng.integers(1, 65, 5000), minlength=65)))
    assert sequences < 1.02 * 5000 * 32.5 / 64 + 2


def test_gaps_are_filled_by_one_two_or_three_lengths():
    for lengths, gap, want in (([7, 3], 7, [7]), ([5, 2, 1], 7, [5, 2]), ([4, 2, 1], 7, [4, 2, 1]), ([3, 3], 6, [3, 3]),
                               ([3], 6, []), ([2, 2, 2], 6, [2, 2, 2]), ([5, 4], 6, [])):
        assert complement_packing.LengthIndex(np.bincount(lengths, minlength=17)).filling(gap) == want


@pytest.mark.parametrize("capacity", [50, 4096])
def test_documents_packed_whole(docs, rows, capacity):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    packed = complement_packing.pack_whole_documents(docs, path, capacity=capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    wanted = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1] for row in rows}
    assert pieces.keys() == wanted.keys() and len(rows) == len(wanted)
    for key, ids in wanted.items():
        parts = sorted(pieces[key], key=lambda row: row.piece)
        assert [row.start for row in parts] == list(range(0, len(ids), capacity)) == [row.piece * capacity for row in parts]
        assert [i for row in parts for i in row.ids] == ids
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1.1 * sum(map(len, wanted.values())) / capacity + 2


def plain_divergence(rows, min_docs, top):
    langs = defaultdict(lambda: defaultdict(Counter))
    spread = defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        langs[lang or ""][source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    found = {}
    for lang, sources in langs.items():
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        counts = {s: {t: c[t] for t in kept} for s, c in sources.items()}
        counts[None] = {t: sum(c[t] for c in sources.values()) for t in kept}
        share = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        for s in sources:
            pairs = [(o, sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (share[s][t] - share[None][t]) ** 2 // share[None][t]) for t in kept
                     if counts[s][t] and share[s][t] > share[None][t]]
            for part, values in (("pair", pairs), ("term", terms)):
                values.sort(key=lambda item: (-item[1], item[0].encode()))
                for rank, (item, value) in enumerate(values if part == "pair" else values[:top], 1):
                    found[lang, s, part, item] = value, rank
    return found


@pytest.mark.parametrize("tile", [1 << 19, 16])
def test_divergence_equals_adding_up_all_terms(docs, no_docs, rows, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE_CELLS", tile)
    monkeypatch.setattr(source_divergence, "STRIP_CELLS", 20)
    found = source_divergence.divergence_audit(docs, top_terms=4).collect()
    want = plain_divergence(rows, 3, 4)
    assert {tuple(r)[:4]: (r.value, r["rank"]) for r in found} == want and len(found) == len(want)
    assert source_divergence.divergence_audit(no_docs).count() == 0


def test_quadtree_sums_and_large_shares(monkeypatch):
    monkeypatch.setattr(source_divergence, "TOGETHER", 50)
    rng = np.random.default_rng(13)
    for shape in ((1, 9), (5, 1), (7, 40), (3, 0)):
        counts = rng.integers(1, 90, shape) * (rng.random(shape) < 0.15)
        totals = counts.sum(axis=1) + shape[1] + 1
        shares = source_divergence.billionths(counts + 1, totals[:, None])
        without = source_divergence.billionths(np.ones_like(totals), totals)
        want = [[int(source_divergence.divergence(p, q).sum()) for q in shares] for p in shares]
        assert (source_divergence.CountTree(counts).pair_sums(shares, without).tolist() if shape[1] else want) == want
    part, whole = 7 * 10 ** 14 + 3, 9 * 10 ** 14 + 7
    assert source_divergence.billionths(np.array([part]), np.array([whole]))[0] == 1 + 10 ** 9 * part // whole


#: Made up for the tests: quality and toxic labels of some documents.
LABELS = [(i, i % 3 % 2, (i % 5 == 0) * 1) for i in range(-5, 700, 2)] + [(2, None, None)]


def plain_audit(rows):
    labels = {i: (quality == 1, toxic == 1) for i, quality, toxic in LABELS}
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    documents = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and smallest[text] < i}
        documents.append((lang or "", {f for f, failed in fails.items() if failed}, *labels.get(i, (False, False))))
    found, shapley = {}, Counter()
    for part in {lang for lang, *_ in documents}:
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), sum(f in d[1] for d in everyone) - len(removed), sum(d[1] == {f} for d in everyone),
                    sum(d[2] for d in removed), sum(d[3] for d in removed)]
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in found.items()}


def test_filter_audit_equals_running_every_order(spark, docs, no_docs, rows):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_interactions.audit_filters(docs, labels)
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == plain_audit(rows)
    assert filter_interactions.audit_filters(no_docs, labels).count() == 0


def test_different_words_are_exact_when_hashes_collide():
    texts = ["a b a", "", "same same", "x" * 20 + "1 " + "x" * 20 + "2 " + "x" * 20 + "1", "b a b"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))

    def collide(data, starts, ends):
        return np.zeros(len(starts), np.uint64)

    for hasher in (SpanHasher(), collide):
        assert filter_interactions.text_measures(data, offsets, hasher)["different"].tolist() == [2, 0, 1, 2, 2]
