"""Prepare a document collection for language-model training.

Toxic documents and texts in no recognisable language are removed, one document
of each group of near copies stays, personal data is replaced, and the rest is
packed into token sequences.  ``run(spark, folder)`` reads ``documents`` and
``labels`` from ``folder`` and returns the packed pieces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm import harmonic_packing, language_codes, similar_documents, surrogates, toxic_spans
from comove.llm.tokenizer_files import tokenizer_path
from comove.session import run_dir

SURROGATE_KEY = "corpus"


def aside(docs: DataFrame) -> DataFrame:
    """The text, and whole rows as one column, so no column of theirs meets one that a stage adds."""
    return docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxic_spans.toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = toxic_spans.score_toxicity(aside(docs), model, carry=("document",))
    return scored.where(F.col("score") < toxic_spans.TOXIC_FROM).select("document.*")


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is clearly in one language; it fills in a missing ``lang``."""
    found = language_codes.identify(aside(docs), language_codes.train(docs), carry=("document",))
    known = found.where((F.col("lang_pred") != language_codes.UNDETERMINED) & ~F.col("ambiguous"))
    lang = F.coalesce("document.lang", "lang_pred")
    return known.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all without an id."""
    others = similar_documents.join_similar(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = surrogates.replace_entities(aside(docs), SURROGATE_KEY)
    document = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return replaced.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences for training, a row for each piece of a document."""
    return harmonic_packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_languages),
    ("near copies", keep_one_of_similar),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages; each one's result is written to the shared folder and read back."""
    folder = run_dir(spark, "corpus")

    def stored(docs: DataFrame, numbered: tuple) -> DataFrame:
        number, (_, stage) = numbered
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(stored, enumerate(STAGES), spark.read.parquet(f"{tables}/documents.parquet"))
