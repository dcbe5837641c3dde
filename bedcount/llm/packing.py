"""Packing documents into training sequences of one length: concatenate, then cut.

All documents stand in one long row of ids, cut every ``length`` ids.  A
document's place in the row comes from running totals in two passes.  A piece
is the part of a document that lies in one sequence; a sequence that spans
partitions has pieces from both, tied together by its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.offsets import partition_offsets
from bedcount.llm.tables import RunFolder, read_table
from bedcount.llm.textblocks import blocks
from bedcount.llm.tokens import encoder, vocabulary_path

LENGTH = 1024


def _tokenize(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encode = TaskContext.get().partitionId(), 0, encoder(vocabulary).encode
        for block in blocks(batches):
            ids, begin = encode(block.column("text"))
            ids = np.insert(ids, begin[1:], end_id)
            begin = begin + np.arange(len(begin))
            data = pa.Array.from_buffers(pa.binary(), block.num_rows, [
                None, pa.py_buffer((4 * begin).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(block.num_rows, part, np.int32)), pa.array(start + begin[:-1]),
                 pa.array(np.diff(begin)), data],
                ["doc_id", "part", "local_start", "doc_tokens", "ids"])
            start += int(begin[-1])
    return run


def pack(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, end_id: int = 0,
         length: int = LENGTH) -> DataFrame:
    """Cut all texts into sequences of ``length`` ids; only the last sequence can be shorter.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``doc_tokens`` (all ids of the document, its end id
    included), ``sequence_id``, ``offset`` (the piece's place in the sequence)
    and ``ids`` (little-endian unsigned 32-bit numbers).  Null and empty texts
    hold only the end id.  Repeated rows are packed once each.  Without a
    ``vocabulary`` file, it is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or vocabulary_path("byte_bpe_50k.json")
    tokens = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _tokenize(vocabulary, end_id), "doc_id long, part int, local_start long, doc_tokens long, ids binary")
    tokens = RunFolder(spark, "packing").store(tokens, "ids", compression="zstd")
    placed = tokens.join(F.broadcast(partition_offsets(tokens, "part", "doc_tokens")), "part")
    place = F.col("before") + F.col("local_start")
    spans = F.sequence(F.floor(place / length), F.floor((place + F.col("doc_tokens") - 1) / length))

    def piece(number: Column) -> Column:
        begin = F.greatest(place, number * length)
        start, size = begin - place, F.least(place + F.col("doc_tokens"), (number + 1) * length) - begin
        return F.struct(start.alias("start"), size.alias("length"), number.alias("sequence_id"),
                        (begin - number * length).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    # Cut inside the row: a long document's ids are not copied for each of its pieces.
    return placed.select("doc_id", "doc_tokens", F.inline(F.transform(spans, piece))).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id``, ``n_tokens`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    return joined.select("sequence_id", "n_tokens", F.aggregate(
        "parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of all documents, with a checksum in place of the ids."""
    pieces = pack(spark, read_table(spark, data_dir, "documents"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
