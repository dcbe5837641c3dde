"""Token ids, token files, packing and mixing: exact round trips on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedcount.llm.mixing import exponent, mix
from bedcount.llm.packing import pack, sequences
from bedcount.llm.token_files import write_token_files
from bedcount.llm.tokens import TextEncoder, vocabulary_path
from corpus_pipeline import mix_sources

ODD = [None, "", " ", "a", "  a  b\n\nc ", "<|endoftext|> is text", "it's (x)y's", "a b　\n c", "x" * 3000, "é, ́e 12a", "same", "same"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_on_whole_texts(name):
    parts = [" ", "  ", "\n", "a", "B", "é", "1", "'", "s", ",", ".", "-", "—", "́", "　", "\x01", "\t", "\"", "日", "\r\n"]
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]
    texts += [f"a {name} b" for name in ("<|endoftext|>", "<|startoftext|>", "<|endoftext|><|endoftext|>")]
    ids, first = TextEncoder(vocabulary_path(name)).encode(pa.array(texts))
    library = Tokenizer.from_file(vocabulary_path(name))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


def _docs(spark, texts):
    return spark.createDataFrame([(i if i != 3 else None, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, part string")


def test_packing_restores_every_document(spark):
    docs = _docs(spark, ODD + [f"text {i} " * i for i in range(60)]).repartition(5)
    pieces = pack(spark, docs, length=64)
    whole = sequences(pieces).orderBy("sequence_id").collect()
    assert [s["sequence_id"] for s in whole] == list(range(len(whole)))
    assert all(s["n_tokens"] == 64 for s in whole[:-1]) and 0 < whole[-1]["n_tokens"] <= 64
    row = np.frombuffer(b"".join(s["ids"] for s in whole), "<u4")
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    want = sorted(tuple(library.encode(r["text"] or "", add_special_tokens=False).ids) + (0,) for r in docs.collect())
    ends = np.flatnonzero(np.append(0, row) == 0)
    got, found = [], {}
    for p in pieces.collect():
        assert len(p["ids"]) == 4 * p["length"]
        found[p["sequence_id"] * 64 + p["offset"] - p["start"]] = p["doc_tokens"]
    got = sorted(tuple(row[a:a + n].tolist()) for a, n in found.items())
    assert got == want and len(ends) >= len(got)
    assert pack(spark, _docs(spark, [])).count() == 0


def test_token_files_hold_all_ids_in_order(spark):
    files = write_token_files(spark, _docs(spark, ODD).repartition(4), vocabulary_path("word_bpe_49k.json"), end_id=2)
    rows = files.orderBy("part", "local_start").collect()
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, *range(4, len(ODD))]
    library = TextEncoder(vocabulary_path("word_bpe_49k.json")).tokenizer
    for r in rows:
        text = ODD[3 if r["doc_id"] is None else r["doc_id"]] or ""
        assert r["tokens"] == library.encode(text, add_special_tokens=False).ids + [2] and r["n_tokens"] == len(r["tokens"])


def test_mixing_reaches_the_repetition_limit_and_loses_nothing(spark):
    sizes = {"large": 6000, "middle": 1500, "small": 400, None: 300}
    rows = [(i, "w " * 10, s, 7) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(k, t, s, p) for k, (_, t, s, p) in enumerate(rows)], "doc_id long, text string, source string, words int")
    mixed = mix(spark, docs, most_repeats=2.5)
    assert mixed.columns == ["doc_id", "text", "source", "words", "mixed"]
    count = {r["source"]: (r["n"], r["d"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    t = 1 - np.log(2.5) / np.log(6000 / 300)
    for source, n in sizes.items():
        assert count[source][1] == n
        assert count[source][0] / n == pytest.approx((6000 / n) ** (1 - t), abs=0.03)
    assert mixed.groupBy("doc_id", "mixed.copy").count().where("count > 1").count() == 0


def test_mixed_sources_are_stored_interleaved(spark, tmp_path):
    rows = [(i, f"w{i} " * 10, "small" if i < 200 else "large") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    for file in sorted((tmp_path / "mixed").glob("part-*.parquet")):
        ids = pq.read_table(file)["doc_id"].to_numpy()
        assert (ids[1:] != ids[:-1]).all()
        shares = [(part < 200).mean() for part in np.array_split(ids, max(1, len(ids) // 1000))]
        assert max(shares) < 2 * min(shares)


def test_exponent_meets_an_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("none", 0)], "source string, words long")
    t = exponent(totals, least_entropy=0.8)
    weights = np.array([0.9, 0.09, 0.01]) ** t
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.8, abs=1e-4)


def test_mixing_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix(spark, spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, "words here", "b")], schema)
    assert mix(spark, odd).where("mixed.copy = 0").count() == 4
