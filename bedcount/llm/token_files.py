"""Token ids as Parquet files that a training job can read selectively.

A file holds ``doc_id``, ``part``, ``local_start``, ``n_tokens`` and the list
column ``tokens``, in ascending doc_id order.  Ids are dictionary-encoded, the
steadily growing numbers delta-encoded.  Row groups and pages are small enough
that, with the page indexes, a reader that wants a few documents or only their
sizes skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.offsets import partition_offsets
from bedcount.llm.tables import RunFolder, read_table
from bedcount.llm.textblocks import blocks
from bedcount.llm.tokens import encoder, vocabulary_path

FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#local_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def _tokenize(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encode = TaskContext.get().partitionId(), 0, encoder(vocabulary).encode
        for block in blocks(batches):
            ids, begin = encode(block.column("text"))
            ids = np.insert(ids, begin[1:], end_id)
            begin = begin + np.arange(len(begin))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(block.num_rows, part, np.int32)), pa.array(start + begin[:-1]),
                 pa.array(np.diff(begin)),
                 pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids.view(np.int32)))],
                ["doc_id", "part", "local_start", "n_tokens", "tokens"])
            start += int(begin[-1])
    return run


def write_token_files(spark: SparkSession, docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs``, end it with ``end_id``, and write the files in doc_id order.

    Returns the table as read back.  Null and empty texts hold only the end id.
    Rows without a doc_id come first; rows that share one are ordered by text.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(
        _tokenize(vocabulary, end_id),
        "doc_id long, part int, local_start long, n_tokens long, tokens array<int>")
    return RunFolder(spark, "token_files").store(tokens, "tokens", **FILE_FORMAT)


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        first = tokens.offsets.to_numpy()
        ids = np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False).astype("<u4"))
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "part", "local_start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "part", "local_start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents and describe each document from them.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.  Without a
    ``vocabulary`` file, it is ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or vocabulary_path("word_bpe_49k.json")
    files = write_token_files(spark, read_table(spark, data_dir, "documents"), vocabulary, end_id)
    # Offsets need the counts alone, so that read skips the ids.
    before = partition_offsets(files, "part", "n_tokens")
    checked = files.mapInArrow(
        _checksum, "doc_id long, part int, local_start long, n_tokens long, ids_crc32 long")
    return checked.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
