"""Toxicity as an expected severity grade.

A cumulative-link model over the words of a text.  Labels say only whether a
text is toxic, so severity grades are derived first: among the labelled texts,
words that occur almost only in toxic ones are marked, and a toxic text is
graded by how many of them it holds (1: up to three, 2: up to seven, 3: more).
Clean texts have grade 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.labelled import labelled_documents
from bedcount.llm.ordinal import Examples, Ftrl, SparseModel, fit
from bedcount.llm.quality_classifier import _LETTER
from bedcount.llm.tables import read_table
from bedcount.llm.textblocks import LOWER_ASCII, blocks, find_runs, hash_spans, text_buffer

SAMPLE = 25_000
GRADE_STEPS = (3, 7)
LEAST_TEXTS, MOST_SHARE = 5, 0.5
FLAG_AT = 0.25
SETTINGS = Ftrl(alpha=0.5, l1=2.0, l2=0.01, positive=True)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words (letters and digits) of each text, and where each text's begin."""
    raw, offsets = text_buffer(texts)
    raw = LOWER_ASCII[raw]
    start, end = find_runs(_LETTER[raw], offsets)
    return hash_spans(raw, start, end), np.searchsorted(start, offsets)


def severity_grades(texts: Examples, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from 0/1 labels; labels that already have more grades stay as they are."""
    if not len(toxic) or toxic.max() > 1 or toxic.min() == toxic.max():
        return toxic
    known, at = np.unique(texts.features, return_inverse=True)
    of_toxic = toxic[texts.rows()] == 1
    bad = np.bincount(at[of_toxic], minlength=len(known)) / (toxic == 1).sum()
    fine = (np.bincount(at[~of_toxic], minlength=len(known)) + 1) / ((toxic == 0).sum() + 1)
    marked = (bad > 20 * fine)[at]
    held = np.bincount(texts.rows(), texts.values * marked, len(toxic))
    return np.where(toxic == 1, 1 + np.searchsorted(GRADE_STEPS, held, "left"), 0)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, labels = [], []
    for block in blocks(batches):
        parts.append(Examples.count(*words(block.column("text"))))
        labels.append(block.column("label").to_numpy())
    toxic = np.concatenate(labels) if labels else np.zeros(0, int)
    texts = Examples.join(parts).held_by(LEAST_TEXTS, MOST_SHARE)
    model = fit(replace(texts, values=np.ones_like(texts.values)), severity_grades(texts, toxic), SETTINGS)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes()]) for x in (model.features, model.weights, model.thresholds)],
        ["features", "weights", "thresholds"])


def train(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> SparseModel:
    """Fit on about ``bound`` labelled documents (``labels.toxic``: 0/1, or grades from 0 upwards)."""
    sample = labelled_documents(docs, labels, "toxic", bound)
    row = sample.select("text", "label").repartition(1).mapInArrow(
        _fit, "features binary, weights binary, thresholds binary").first()
    if row is None:
        return SparseModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 9.0))
    return SparseModel(*(np.frombuffer(x, kind) for x, kind in zip(row, (np.uint64, float, float))))


def score_documents(docs: DataFrame, model: SparseModel) -> DataFrame:
    """Score every row of ``docs``.

    Returns ``doc_id``, ``expected_severity`` (the sum over grades of the
    probability to reach them), ``p_toxic`` (to reach grade 1), ``severity``
    (the highest grade reached with a probability of ``FLAG_AT`` or more: a
    missed insult costs more than a second look) and ``toxic`` (whether that is
    above 0).  Null and empty texts hold no words and are clean.
    """
    def run(batches):
        for block in blocks(batches):
            hashes, first = words(block.column("text"))
            total = np.concatenate([[0.0], np.cumsum(model.weight_of(hashes))])
            above = model.above(total[first[1:]] - total[first[:-1]])
            grade = (above >= FLAG_AT).sum(1)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0]),
                 pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                ["doc_id", "expected_severity", "p_toxic", "severity", "toxic"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, expected_severity double, p_toxic double, severity int, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
