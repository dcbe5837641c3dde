"""Text quality by logistic regression on hashed word n-grams.

Words, runs of punctuation, words in capitals and repeats of the word before
are the tokens; single tokens and pairs are hashed to 64 bits.  A text's
features are the shares of its n-grams, so long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.labelled import labelled_documents
from bedcount.llm.ordinal import Examples, Ftrl, SparseModel, fit
from bedcount.llm.tables import read_table
from bedcount.llm.textblocks import IS_WORD_BYTE, LOWER_ASCII, blocks, find_runs, hash_spans, mix, text_buffer

SAMPLE = 8_000
SETTINGS = Ftrl(alpha=5.0, l1=0.5, l2=0.001)
SCALE = 10

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | np.array([chr(b).isalnum() for b in _BYTES])
_PUNCTUATION = IS_WORD_BYTE & ~_LETTER
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_SMALL = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_SHOUT, _AGAIN = np.uint64(11), np.uint64(13)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the single tokens and token pairs of each text, and where each text's begin."""
    raw, offsets = text_buffer(texts)
    spans = [find_runs(kind[raw], offsets) for kind in (_LETTER, _PUNCTUATION)]
    start, end = (np.concatenate(x) for x in zip(*spans))
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    token = hash_spans(LOWER_ASCII[raw], start, end)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    again = np.zeros(len(token), bool)
    again[1:] = (token[1:] == token[:-1]) & (row[1:] == row[:-1])
    edges = np.stack([start, end], 1).ravel()
    within = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[raw])])[edges].reshape(-1, 2)).ravel()
    token[(within(_CAPITAL) > 1) & (within(_SMALL) == 0)] = _SHOUT
    token[again] = _AGAIN
    pair = mix(token[:-1] * np.uint64(0x9E3779B97F4A7C15) + token[1:]) if len(token) else token
    out = np.empty(2 * len(token), np.uint64)
    out[::2] = token
    out[1::2] = np.append(pair, np.uint64(0))[: len(token)]
    last = first[1:][first[1:] > first[:-1]] - 1
    out[2 * last + 1] = out[2 * last]  # a text's last token has no pair and counts twice
    return out, 2 * first


def scores(texts: pa.Array, model: SparseModel) -> np.ndarray:
    """The probability of grade 1 for each text: a sparse dot product of weights and n-gram shares."""
    hashes, first = ngrams(texts)
    total = np.concatenate([[0.0], np.cumsum(model.weight_of(hashes))])
    dot = SCALE * (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
    return model.above(dot)[:, 0]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, grades = [], []
    for block in blocks(batches):
        hashes, first = ngrams(block.column("text"))
        counted = Examples.count(hashes, first)
        size = np.maximum(np.diff(first), 1)
        parts.append(replace(counted, values=SCALE * counted.values / size[counted.rows()]))
        grades.append(block.column("label").to_numpy())
    texts = Examples.join(parts).held_by(3, 1.0)
    model = fit(texts, np.concatenate(grades) if grades else np.zeros(0, int), SETTINGS)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes()]) for x in (model.features, model.weights, model.thresholds)],
        ["features", "weights", "thresholds"])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, bound: int = SAMPLE) -> SparseModel:
    """Fit the classifier on about ``bound`` labelled documents (``labels.quality``, 0 or 1).

    The bounded sample is fitted in one task; only the non-zero weights reach
    the driver.  Without any usable label, every text scores one half.
    """
    sample = labelled_documents(docs, labels, "quality", bound, usable)
    row = sample.select("text", "label").repartition(1).mapInArrow(
        _fit, "features binary, weights binary, thresholds binary").first()
    if row is None:
        return SparseModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(1))
    return SparseModel(*(np.frombuffer(x, kind) for x, kind in zip(row, (np.uint64, float, float))))


def score_documents(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; null and empty texts get the score of no features."""
    def run(batches):
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores(block.column("text"), model))],
                                             ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one labelled document in five is held out of the fit.

    Held out are those whose doc_id, as text, has a CRC-32 that five divides.
    Rows without a doc_id are scored too and count as not held out.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels, usable=~held_out)
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
