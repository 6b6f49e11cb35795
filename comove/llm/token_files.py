"""Token ids of a corpus as ORC files, in the order of document ids.

Each file covers one range of document ids and is sorted by them.  ORC keeps
the ids as run-length and bit-packed integers in stripes that are read in
parallel; row indexes and a Bloom filter on ``doc_id`` let a reader of a few
documents skip all other stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.llm.id_ranges import range_bounds, range_number
from comove.llm.text_arrays import list_array
from comove.llm.tokenizer_files import WORD_PATTERN, encode_batches, piece_encoder, share_file, tokenizer_path
from comove.session import run_dir

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1_000


def encode_words(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text by a vocabulary that drops white space, ``end_id`` last."""
    vocabulary = share_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(vocabulary.value, WORD_PATTERN)
        for batch, ids, lengths in encode_batches(batches, encode, keep_spaces=False):
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            yield pa.record_batch([batch.column("doc_id"), list_array(ids, lengths + 1)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = 2,
                      documents_per_file: int = 20_000) -> None:
    """Encode all texts and write them to a new ``folder`` in ascending order of ``doc_id``.

    The column ``part`` numbers the ranges of ids, from the lowest.
    """
    bounds = range_bounds(docs, documents_per_file)
    (encode_words(docs, vocabulary_path, end_id)
     .withColumn("part", range_number(bounds))
     .repartitionById(len(bounds) + 1, "part")
     .sortWithinPartitions("doc_id")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", ROWS_PER_INDEX)
     .option("compression", "zstd").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``part`` of written files; a filter on ``doc_id`` skips other stripes."""
    return spark.read.schema("doc_id long, ids array<int>, part int").orc(folder)


def token_positions(tokens: DataFrame) -> DataFrame:
    """Each document's place in the corpus-wide run of ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers).
    Running sums stay within a file; files are joined by their totals.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            ends = (ids.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("part"), batch.column("doc_id"),
                                   pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64)),
                                   pa.array(sums, pa.int64())], ["part", "doc_id", "n_tokens", "ids_crc32"])

    sizes = tokens.select("part", "doc_id", F.size("ids").cast("long").alias("n_tokens"))
    totals = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    in_file = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tokens.select("part", "doc_id", "ids")
            .mapInArrow(digest, "part int, doc_id long, n_tokens long, ids_crc32 long")
            .withColumn("in_file", in_file).join(before, "part")
            .select("doc_id", (F.col("before") + F.col("in_file") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and return what they hold, document by document."""
    folder = run_dir(spark, "token-files") + "/tokens"
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"))
    return token_positions(read_token_files(spark, folder))
