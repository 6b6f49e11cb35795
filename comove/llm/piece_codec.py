"""Encoding documents into SentencePiece ids and decoding them back.

No piece of the vocabulary has a white-space marker after another character,
so a marked word is segmented the same way wherever it stands.  Each batch of
documents therefore keeps a table of its distinct marked words, segments each
once and joins the ids back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm.text_arrays import SpanHasher, encode_distinct, list_array, segment_spans, small_batches
from comove.llm.tokenizer_files import share_file, tokenizer_path

MARKER = "▁"


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_vocabulary(model: bytes) -> None:
    """Refuse a model in which a piece could span two marked words."""
    pieces = _processor(model)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(f"piece {piece!r} spans two words; distinct words can't be segmented alone")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every whole text, with the model's end id last.

    Takes ``doc_id`` and ``text``; returns ``doc_id`` and ``ids`` (array of int).
    A null or empty text has the end id alone.  Repeated rows stay repeated.
    """
    model = share_file(docs.sparkSession, model_path)
    check_vocabulary(model.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, hasher = _processor(model.value), SpanHasher()
        lone_marker = [pieces.piece_to_id(MARKER)]

        def encode(words: list[str]) -> list[list[int]]:
            # Every word has its marker as a leading space; the model adds one itself.
            ids = pieces.encode([word[1:] for word in words], num_threads=1)
            return [i or lone_marker for i in ids]

        for batch, data, offsets in small_batches(batches):
            ids, lengths = encode_distinct(data, offsets, partial(segment_spans, spaces=(0x20,)), encode, hasher)
            ids = np.insert(ids, np.cumsum(lengths), pieces.eos_id())
            yield pa.record_batch([batch.column("doc_id"), list_array(ids, lengths + 1)], ["doc_id", "ids"])

    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    return marked.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the text that its ids stand for as ``text``."""
    model = share_file(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pieces.decode(part.column("ids").to_pylist(), num_threads=1)
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
