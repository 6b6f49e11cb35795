"""The whole corpus pipeline on odd rows, and models on workers that lack the library."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tempfile

import pytest

import corpus_pipeline
from comove.session import run_dir

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Extra columns named as those that the stages add on the way.
EXTRA = ["score", "spans", "_text", "document", "lang_pred", "ambiguous", "_lowered", "n_replaced", "class_id", "toxic"]
WORDS = ("river stone market window evening garden letter winter morning bridge table summer forest village "
         "paper silver music station captain harbour").split()


def made_up_rows() -> list[tuple]:
    """Ordinary texts, ten toxic ones by a made-up word, copies, an address, and rows without text or id."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(80)]
    texts[:10] = [text + " zorgle zorgle" for text in texts[:10]]
    texts[20] = texts[21] = texts[22] + " again"
    texts[30] += " write to jane.doe@example.com"
    return [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)] + [
        (100, None, None, None, None), (101, "", "en", None, 0), (102, "12 34 !!", None, None, 8),
        (None, texts[40] + " without id " + texts[41], None, "web", 1)]


@pytest.fixture(scope="module")
def folder(spark):
    root = run_dir(spark, "corpus-test")
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *(f"'kept' AS {name}" for name in EXTRA)).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 10)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        path = f"{run_dir(spark, 'stage')}/docs"
        found.write.parquet(path)
        docs = spark.read.parquet(path)
        assert {value for row in docs.select(*EXTRA).distinct().collect() for value in row} == {"kept"}
        ids.append({row.doc_id for row in docs.select("doc_id").collect()})
    toxic, language, near, private = ids
    assert toxic == set(range(10, 80)) | {100, 101, 102, None}
    assert language == toxic - {100, 101, 102}
    assert near == language - {21, 22} == private
    texts = {row.doc_id: row for row in docs.collect()}
    assert "jane.doe@" not in texts[30].text and texts[30].n_chars == len(texts[30].text)
    assert texts[None].lang == "en"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == private


def test_pipeline_runs_whole(spark, folder):
    assert corpus_pipeline.run(spark, folder).select("sequence_id").distinct().count() > 0


SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from comove.llm import language_codes, seating_model, toxic_spans
from comove.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(i, "bad word here" if i % 2 else "all good", "en" if i % 3 else "fr", i % 2)
                              for i in range(12)], "doc_id long, text string, lang string, toxic int")
print("TOXIC", toxic_spans.score_toxicity(docs, toxic_spans.train(docs)).count())
print("LANGUAGE", language_codes.identify(docs, language_codes.train(docs)).count())
print("SEATING", seating_model.score_texts(docs, seating_model.train(docs)).count())
"""
