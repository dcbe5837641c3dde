"""The language of a text by rank-order profiles of letter n-grams.

A profile lists n-grams by how many others are more frequent.  A document is as
far from a language as its own n-grams stand out of place in that language's
profile, summed over the document's most frequent ones.  N-grams have one to
three characters; everything but letters counts as one kind of gap, and a gap
only stands at an n-gram's ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.llm.tables import read_table
from bedcount.llm.textblocks import blocks

#: Documents that profiles are counted on, at most about so many of all languages together.
SAMPLE = 20_000
#: N-grams of a profile, and the rank from which a document's own n-grams are left out.
PROFILE = 1_000
UNKNOWN = "und"

_GRAM_BITS, _LETTER_BITS = 41, 13


@cache
def _letters() -> np.ndarray:
    """A small number for each code point that is a letter; 0 for all others."""
    is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, np.arange(0x110000) % ((1 << _LETTER_BITS) - 1) + 1, 0).astype(np.uint64)


@dataclass(frozen=True)
class Grams:
    """Distinct n-grams of each text of a block: ``row``, ``gram`` and ``count``, ordered by the first two."""

    row: np.ndarray
    gram: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Grams:
        lowered = [(t or "").lower() + "\n" for t in texts]
        row = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) for t in lowered]) << np.uint64(_GRAM_BITS)
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        here = _letters()[points]
        before = np.concatenate([np.zeros(min(1, len(here)), np.uint64), here[:-1]])
        after = np.concatenate([here[1:], np.zeros(min(1, len(here)), np.uint64)])
        size, letter = np.uint64(_LETTER_BITS), np.flatnonzero(here)
        tag = lambda n: np.uint64(n << (_GRAM_BITS - 2))
        two = np.flatnonzero((here | before) > 0)
        keys = np.concatenate([
            row[letter] | tag(1) | here[letter],
            row[two] | tag(2) | before[two] << size | here[two],
            row[letter] | tag(3) | (before[letter] << size | here[letter]) << size | after[letter]])
        keys.sort()
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        return cls((keys[first] >> np.uint64(_GRAM_BITS)).astype(np.int64),
                   (keys[first] & np.uint64((1 << _GRAM_BITS) - 1)).astype(np.int64), np.diff(np.append(first, len(keys))))

    def ranks(self) -> np.ndarray:
        """How many n-grams of the same text are more frequent than each."""
        place = self.row.astype(np.uint64) << np.uint64(32) | np.uint64(0xFFFFFFFF) - self.count.astype(np.uint64)
        ordered = np.sort(place)
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(place)), bool), ordered[1:] != ordered[:-1]]))
        return first[np.searchsorted(ordered[first], place)] - np.searchsorted(self.row, self.row)


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, k]`` is the rank of n-gram ``grams[i]`` in the language ``names[k]``; ``PROFILE`` where it has none."""

    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text, and how much nearer it is than the next one (0 to 1)."""
        found = Grams.of(texts)
        rank = found.ranks()
        used = rank < PROFILE
        row, gram, rank = found.row[used], found.gram[used], rank[used]
        letters = np.bincount(row, minlength=len(texts)) > 0
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        # N-grams that no profile holds are as far out of place in all of them.
        place = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        known = self.grams[place] == gram
        unknown = np.bincount(row[~known], minlength=len(texts)) * float(PROFILE)
        row, place, rank = row[known], place[known], rank[known]
        far = np.stack([unknown + np.bincount(row, np.where(
            self.ranks[place, k] < PROFILE, np.abs(self.ranks[place, k] - rank), PROFILE), len(texts))
            for k in range(len(self.names))], 1)
        best = far.argmin(1)
        nearest = far[np.arange(len(texts)), best]
        far[np.arange(len(texts)), best] = np.inf
        second = far.min(1)
        score = np.where(np.isinf(second), 1.0, 1 - nearest / np.maximum(second, 1e-9))
        score = np.where(letters & (second > 0), score, 0.0)
        return [self.names[b] if ok else UNKNOWN for b, ok in zip(best, letters)], score


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        langs = block.column("lang").dictionary_encode()
        found, lang = Grams.of(block.column("text").to_pylist()), langs.indices.to_numpy()
        keys, at = np.unique(lang[found.row].astype(np.int64) << _GRAM_BITS | found.gram, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(keys >> _GRAM_BITS)), pa.array(keys & ((1 << _GRAM_BITS) - 1)),
             pa.array(np.bincount(at, found.count, len(keys)).astype(np.int64))], ["lang", "gram", "n"])


def learn(docs: DataFrame, usable: Column | None = None, bound: int = SAMPLE) -> Profiles:
    """Count the profiles of all values of ``lang`` on about ``bound`` documents that have text and ``lang``.

    The choice depends on the doc_id's hash alone.  Counts are added up on the
    cluster, and only the ``PROFILE`` most frequent n-grams of each language
    reach the driver.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    if usable is not None:
        known = known.where(usable)
    share = min(1.0, bound / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = sample.select(F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(
        _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE)
    top = top.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("n"))) - 1)
    table = top.select("lang", "gram", "rank").toPandas()
    names = sorted(table["lang"].unique())
    grams, at = np.unique(table["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(names)), PROFILE)
    ranks[at, np.searchsorted(names, table["lang"]) if names else at] = table["rank"]
    return Profiles(names, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  The score is 0 where two languages
    are equally near; the first by name is then given.  Repeated rows are judged
    each by itself, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches):
        for block in blocks(batches):
            names, score = profiles.judge(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one document in five is held out of the profiles.

    Held out are those whose doc_id, as text, has a CRC-32 that five divides.
    Rows without a doc_id are judged too and count as not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % 5 == 0
    return identify(docs, learn(docs, usable=~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
