"""Removing passages of lines that other documents already hold.

A passage is a run of whole lines with 40 words or more.  From each line on, and
up to each line, the shortest such run is taken.  It depends on nothing but its
own lines, so a passage holds the same ones wherever it stands, and together they
cover all of its lines.  Shorter repeats are found in chunks: a rolling hash over
the last line hashes decides where a chunk ends.  Runs and chunks are counted over
all documents by a 64-bit hash; those that repeat are told apart by the SHA-256
of their text, and every later copy is removed.  A passage is only removed where
its first copy stays whole, and shorter repeats never cut into a first copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder, put_back, read_table, set_aside
from bedcount.llm.textblocks import WordTable, blocks, mix

PASSAGE_WORDS = 40
#: A chunk ends after a short line in one of so many cases.
CHUNK_LINES = 3
POWER = np.uint64(0xD1342543DE82EF95)
WORD = r"[^\x20\x09-\x0D]"


def runs(texts: pa.Array) -> dict[str, np.ndarray]:
    """The runs of lines of each text by which repeats are found, each once.

    ``row``; ``start`` and ``end`` in bytes of ``raw``; ``first_char`` and
    ``end_char`` in code points, counted from the text's start; ``hash``;
    ``alone``, whether the run is a single short line, and ``passage``, whether it
    has ``PASSAGE_WORDS`` words.  In code points a run
    includes its last newline, but its hash and its bytes do not.
    """
    words = WordTable(texts)
    raw, offsets = words.raw, words.offsets
    newline = np.flatnonzero(raw == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1], newline + 1]))
    end = np.sort(np.concatenate([newline, offsets[1:]]))
    row = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, newline, "right") - 1]))
    # Words before each line, and before the end.
    before = np.searchsorted(words.start, np.append(start, len(raw)))
    long = np.diff(before) >= PASSAGE_WORDS
    # A line's hash covers its words and their places; other white space is left to the comparison.
    of_line = np.searchsorted(start, words.start, "right") - 1
    term = mix(words.hashes() + mix((words.start - start[of_line]).astype(np.uint64)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(term, dtype=np.uint64)])
    line = mix(np.diff(total[before]) + (end - start).astype(np.uint64))

    # A chunk ends after line i if it is a passage or the next one is, if the text ends, or by the rolling hash.
    rolling, follows = line.copy(), np.flatnonzero(row[1:] == row[:-1]) + 1
    rolling[follows] = mix(line[follows - 1] * np.uint64(0x9E3779B97F4A7C15) + line[follows])
    last = long | (rolling % np.uint64(CHUNK_LINES) == 0)
    last[:-1] |= long[1:] | (row[1:] != row[:-1])
    last[-1:] = True
    stop = np.flatnonzero(last)
    begin = np.concatenate([[0], stop[:-1] + 1])[:len(stop)]
    filled = before[stop + 1] > before[begin]

    # The shortest passages from each line with words on, and up to each.
    at = np.flatnonzero(np.diff(before))
    onward = np.searchsorted(before, before[at] + PASSAGE_WORDS) - 1
    back = np.searchsorted(before, before[at + 1] - PASSAGE_WORDS, "right") - 1
    begin = np.concatenate([begin[filled], at, back])
    stop = np.concatenate([stop[filled], onward, at])
    inside = (begin >= 0) & (stop < len(line))
    begin, stop = begin[inside], stop[inside]
    inside = row[begin] == row[stop]
    begin, stop = np.divmod(np.unique(begin[inside] * len(line) + stop[inside]), max(len(line), 1))

    # Sums of line hashes times powers give the hash of any run; the inverse power takes out where it begins.
    power = np.cumprod(np.full(len(line), POWER, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(line), pow(int(POWER), -1, 1 << 64), np.uint64), dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * power, dtype=np.uint64)])
    first, final, row = start[begin], end[stop], row[begin]
    whole = (total[stop + 1] - total[begin]) * inverse[begin] + (final - first).astype(np.uint64)
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    after = np.minimum(final + 1, offsets[row + 1])
    return {"row": row, "start": first, "end": final, "raw": raw, "hash": mix(whole).view(np.int64),
            "first_char": points[first] - points[offsets[row]], "end_char": points[after] - points[offsets[row]],
            "alone": (begin == stop) & ~long[begin], "passage": before[stop + 1] - before[begin] >= PASSAGE_WORDS}


def _runs(with_digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = runs(block.column("text"))
            if not with_digest:
                yield pa.RecordBatch.from_arrays([pa.array(found["hash"])], ["hash"])
                continue
            own = block.select(["doc_id", "row_key"]).take(pa.array(found["row"]))
            names = ["hash", "first_char", "end_char", "alone", "passage"]
            data = memoryview(found["raw"].tobytes())
            digests = [sha256(data[a:b]).digest() for a, b in zip(found["start"].tolist(), found["end"].tolist())]
            yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(found[n]) for n in names), pa.array(digests, pa.binary())],
                                             ["doc_id", "row_key", *names, "digest"])
    return run


def later_copies(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every run of ``found`` but the first of its text; one that overlaps its first begins where that ends."""
    first, inside = F.col("first"), (F.col("row_key") == F.col("first.row_key")) & (F.col("first_char") < F.col("first.end_char"))
    begin = F.when(inside, F.col("first.end_char")).otherwise(F.col("first_char"))
    own = F.struct("doc_id", "row_key", "first_char", "end_char")
    return found.join(firsts.drop("passage"), "digest").where(~own.eqNullSafe(first)).select(
        "digest", "row_key", begin.alias("first_char"), "end_char", "alone", "passage").where("first_char < end_char")


def mark_conflicts(later: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``conflict`` to the later copies and the first passages of each text.

    A first passage has one if a later copy of another passage lies in it; a
    shorter later copy has one if it lies in a first passage.  Sources stand at
    their begin and what is asked about at its end, so a running maximum of the
    sources' ends tells whether any of them reaches in.
    """
    first = firsts.where("passage").select("digest", "first.row_key", "first.first_char", "first.end_char",
                                           F.lit(False).alias("alone"), F.lit(True).alias("passage"), F.lit(True).alias("is_first"))
    rows = later.withColumn("is_first", F.lit(False)).unionByName(first)
    source, asks = F.lit(True).alias("source"), F.lit(False).alias("source")
    events = rows.where("passage").select("*", source).unionByName(rows.where("is_first or not passage").select("*", asks))
    place = F.when(F.col("source"), F.col("first_char")).otherwise(F.col("end_char"))
    before = Window.partitionBy("row_key").orderBy(place, "source").rowsBetween(Window.unboundedPreceding, -1)
    reach = lambda is_first: F.max(F.when(F.col("source") & (F.col("is_first") == is_first), F.col("end_char"))).over(before)
    return events.withColumn("conflict", F.when(F.col("source"), False).otherwise(F.coalesce(
        F.when(F.col("is_first"), reach(False)).otherwise(reach(True)) > F.col("first_char"), F.lit(False)))).where(
        "not (source and is_first)").drop("source")


def repeated_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Runs of lines to remove, ``docs`` having doc_id, row_key and text.

    These stand earlier too: under a smaller doc_id, or earlier in the text.
    Runs can overlap.
    """
    folder = RunFolder(spark, "repeated_lines")
    repeated = docs.mapInArrow(_runs(False), "hash long").groupBy("hash").count().where("count > 1").select("hash")
    found = docs.mapInArrow(_runs(True), "doc_id long, row_key long, hash long, first_char long, end_char long, "
                                         "alone boolean, passage boolean, digest binary")
    found = folder.store(found.join(folder.store(repeated, "repeated"), "hash").drop("hash"), "found")
    # Stored, so that Spark can split a text that stands very often when it joins them.
    firsts = folder.store(found.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row_key", "first_char", "end_char")).alias("first"), F.any_value("passage").alias("passage"),
        F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    marked = folder.store(mark_conflicts(later_copies(found, firsts), firsts), "marked")
    broken = folder.store(marked.where("is_first and conflict").select("digest"), "broken")
    return marked.where("not is_first and not conflict").join(broken, "digest", "left_anti").select(
        "row_key", "first_char", "end_char", "alone")


def without(text: Column, spans: Column) -> Column:
    """What a text holds before, between and after sorted spans that do not overlap."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end_char"]))
    starts = F.concat(F.transform(spans, lambda s: s["first_char"]), F.array(F.length(text).cast("long")))
    return F.array_join(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(
        text, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int"))), "")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cut from each text the passages that an earlier document, or the text itself, already holds.

    Every run of whole lines with 40 words or more goes if it stands earlier and
    stays whole there, and so do shorter runs that make up whole chunks.  Returns
    all columns of ``docs`` with the shortened ``text`` and a struct ``repeats``,
    which replaces a column of that name: ``n_chars`` removed and ``emptied``,
    whether nothing else was left.  A single short line that repeats, such as a
    heading, stays, unless all of the text is repeated.  Null, empty and blank
    texts stay as they are.  Rows that share both doc_id and text count as one
    document and are all kept.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").cast("long"), key.alias("row_key"), F.col("text").cast("string"))
    # Of runs that overlap, each later one keeps what reaches past those before it.
    before = Window.partitionBy("row_key").orderBy("first_char", F.desc("end_char")).rowsBetween(
        Window.unboundedPreceding, -1)
    cut = repeated_runs(spark, texts).distinct().withColumn("reached", F.max("end_char").over(before))
    span = F.struct(F.greatest("first_char", "reached").alias("first_char"), "end_char", "alone")
    cut = cut.where("reached is null or end_char > reached").groupBy("row_key").agg(
        F.array_sort(F.collect_list(span)).alias("spans"))
    joined = set_aside(docs, "doc_id", "text").withColumn("row_key", key).join(cut, "row_key", "left")
    # Under its old name, the lambdas below would take the new text for it.
    joined = joined.withColumnRenamed("text", "whole")

    spans, text = F.col("spans"), F.col("whole").cast("string")
    emptied = F.coalesce(~without(text, spans).rlike(WORD), F.lit(False))
    shorter = F.when(spans.isNull(), text).when(emptied, "").otherwise(without(text, F.filter(spans, lambda s: ~s["alone"])))
    lost = F.coalesce(F.length(text) - F.length(shorter), F.lit(0))
    shortened = joined.select("doc_id", shorter.alias("text"), "others",
                              F.struct(lost.alias("n_chars"), emptied.alias("emptied")).alias("repeats"))
    return put_back(shortened, docs.columns, "repeats")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that earlier ones hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(spark, docs).select(
        "doc_id", "text", F.col("repeats.n_chars").alias("removed_chars"), "repeats.emptied")
