"""Quality rules: two plain limits, then gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.boosting import Trees, fit
from bedcount.llm.labelled import label_sample
from bedcount.llm.tables import RunFolder, read_table
from bedcount.llm.textblocks import WordTable, blocks, hash_spans, mix, sum_by_row, window_hashes

SAMPLE = 20_000
KEEP_AT = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters",
          "n_capitals", "n_marks", "n_same_words")
#: Features of the trees and whether more of each may only lower the score (-1), or either (0).
FEATURES = {
    "word_length": 0, "lines_per_word": 0, "symbols_per_word": -1, "dup_lines_share": -1, "repeat_share": -1,
    "capitals_share": -1, "marks_per_word": -1, "same_words_share": -1,
}

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_CODE_POINT = (_BYTES & 0xC0) != 0x80
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in _BYTES]) | (_BYTES >= 0xC0)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_MARK = np.isin(_BYTES, list(b"!?=~_^{}[]/\\+@"))
_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text.  A null or empty text counts 0 throughout."""
    words = WordTable(texts)
    raw, offsets, first, n = words.raw, words.offsets, words.first, len(words.count)
    per_row = lambda kind: sum_by_row(kind[raw], offsets)
    starts = np.concatenate([[0], np.cumsum(_CODE_POINT[raw])])
    hashes, row = words.hashes(), words.rows()

    # Lines: between newlines, and never across texts.
    newline = np.flatnonzero(raw == 0x0A)
    line_start = np.sort(np.concatenate([offsets[:-1], newline + 1]))
    line_end = np.sort(np.concatenate([newline, offsets[1:]]))
    line_row = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, newline, "right") - 1]))
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_row, line_start, line_end = line_row[filled], line_start[filled], line_end[filled]
    salt = lambda r: mix(r.astype(np.uint64) + np.uint64(1))
    line = np.unique(hash_spans(raw, line_start, line_end) ^ salt(line_row), return_index=True)[1]
    n_lines = np.bincount(line_row, minlength=n)

    # Words inside a three-word window that its text holds at least twice.
    windows = window_hashes(hashes, 3)
    whole = row[:len(windows)] == row[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    _, group, count = np.unique(windows[at] ^ salt(row[at]), return_inverse=True, return_counts=True)
    again = at[count[group] > 1]
    covered = np.zeros(len(hashes), bool)
    for step in range(3):
        covered[again + step] = True
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return dict(zip(COUNTS, (
        words.count, sum_by_row(starts[words.end] - starts[words.start], first), per_row(_SYMBOL),
        n_lines - np.bincount(line_row[line], minlength=n), sum_by_row(covered, first), n_lines,
        per_row(_LETTER), per_row(_CAPITAL), per_row(_MARK), sum_by_row(same, first))))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' inputs, a column per entry of ``FEATURES``."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words = np.maximum(c["n_words"], 1)
    return np.stack([
        c["word_chars"] / words, c["n_lines"] / words, c["n_symbols"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
        c["n_capitals"] / np.maximum(c["n_letters"], 1), c["n_marks"] / words, c["n_same_words"] / words], 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts = statistics(block.column("text"))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS)],
                                         ["doc_id", *COUNTS])


def train(counted: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> Trees | None:
    """Fit the trees on the statistics of about ``bound`` labelled documents (``labels.quality``).

    The sample is a few numbers per document and is fitted on the driver.
    Without a usable label there is no model.
    """
    sample = counted.join(F.broadcast(label_sample(labels, "quality", bound)), "doc_id").select(*COUNTS, "label")
    rows = sample.toPandas().sort_values([*COUNTS, "label"])
    if not len(rows):
        return None
    return fit(features({c: rows[c].to_numpy() for c in COUNTS}), rows["label"].to_numpy(float),
               np.array(list(FEATURES.values())))


def _judge(model: Trees | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            words, repeated = counts["n_words"], counts["n_repeat_words"]
            failed = (words < 50) | (100 * repeated > 50 * words)
            score = model.score(features(counts)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(failed), pa.array(~failed & (score >= KEEP_AT))],
                [*batch.schema.names, "score", "base_failed", "kept"])
    return run


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    Returns ``doc_id``, the ``COUNTS``, ``score``, ``base_failed`` and ``kept``.
    A document fails outright with fewer than 50 words (null and empty texts
    do), or if over half of its words lie in repeated three-word windows.
    Otherwise it is kept if the trees give it ``KEEP_AT`` or more; without a
    usable label there are no trees, and it is kept.
    """
    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_count, _SCHEMA)
    counted = RunFolder(spark, "document_rules").store(counted, "statistics")
    return counted.mapInArrow(_judge(train(counted, labels)),
                              _SCHEMA + ", score double, base_failed boolean, kept boolean")


def keep_good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns.

    The verdict is taken where the text is, so no text moves between tasks.
    """
    judge = _judge(train(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(label_sample(labels, "quality", SAMPLE).select("doc_id")), "doc_id", "left_semi").mapInArrow(
        _count, _SCHEMA), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = statistics(block.column("text"))
            table = pa.RecordBatch.from_arrays([pa.array(counts[c]) for c in COUNTS], list(COUNTS))
            yield block.filter(next(judge(iter([table]))).column("kept"))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
