"""Reading tokenizer vocabularies and encoding text columns with them.

Vocabulary files are read once, where the job is submitted, and sent to the
tasks: executors need no copy on their own disks.  A file is at most a few MB.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from comove.llm.text_arrays import LOWER, SpanHasher, encode_distinct, letter_spans, segment_spans, small_batches

#: How a byte-level vocabulary splits text before merging, white space included.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How a lower-case vocabulary with word ends splits text; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a small local file, for all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


#: Words whose ids are kept from one batch to the next, about.
KEPT_WORDS = 150_000
#: Bytes of text that a task encodes together, and of those it cuts into words at once.
BATCH, BLOCK = 5 << 19, 1_000_000


class WordIds(dict):
    """Token ids of pre-split words, by the tokenizer's own merge model; each word is merged once."""

    def __init__(self, model):
        self.merge, self.letters = model.tokenize, byte_letters()

    def __missing__(self, word: str) -> array:
        spelled = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
        self[word] = ids = array("i", [token.id for token in self.merge(spelled)])
        return ids


def piece_encoder(vocabulary: bytes, pattern: str) -> Callable[[list[str]], list[Sequence[int]]]:
    """Encoder of text pieces: normalize, split by ``pattern`` and merge, as the tokenizer file asks.

    Texts that spell a special token get the ids of ordinary text.
    """
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    split = regex.compile(pattern).findall
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
    ids = WordIds(tokenizer.model)

    def piece_ids(piece: str) -> Sequence[int]:
        if piece.isascii():
            if normalize:
                piece = piece.lower()
            if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():  # one word, however it is split
                return ids[piece]
        elif normalize:  # up to U+012F this is lower case alone
            piece = piece.lower() if max(piece) < "\u0130" else normalize(piece)
        words = split(piece)
        return ids[words[0]] if len(words) == 1 else [i for word in words for i in ids[word]]

    def encode(pieces: list[str]) -> list[Sequence[int]]:
        if len(ids) > KEPT_WORDS:
            ids.clear()
        return list(map(piece_ids, pieces))

    return encode


def encode_batches(batches: Iterator[pa.RecordBatch], encode: Callable, keep_spaces: bool, column: str = "text",
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the ids of all its texts, one after the other, and the ids per text.

    Without ``keep_spaces`` the vocabulary must ignore white space and letter case and split by ``WORD_PATTERN``.
    """
    hasher = SpanHasher() if keep_spaces else SpanHasher(LOWER)
    for batch, data, offsets in small_batches(batches, column, BATCH):
        yield batch, *encode_distinct(data, offsets, segment_spans if keep_spaces else letter_spans, encode, hasher, BLOCK)
