"""Near duplicates, repeated lines and nearest neighbours against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedcount.llm import near_duplicates
from bedcount.llm.near_duplicates import MinHash, confirmed_groups, joining, near_duplicate_groups, overlaps, sketches
from bedcount.llm.repeated_lines import remove_repeated_lines
from bedcount.llm.tables import connected_components
from bedcount.llm.vector_search import nearest
from corpus_pipeline import cut_repeated_lines, keep_one_of_each_group, mix_sources

DOCS = "doc_id long, text string, component string, _plan string, source string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "s") for i, t in rows], DOCS)


def _groups(rows, size, percent):
    """Component of each doc_id, from all pairs of full shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return {rows[a][0]: min(rows[b][0] for b in range(len(rows)) if label[b] == label[a]) for a in range(len(rows))}


@pytest.mark.parametrize("settings", [MinHash(), MinHash(shingle_words=3, percent=85), MinHash(block=2)])
def test_near_duplicates_match_all_pairs(spark, settings):
    rng = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "two words"), (904, "TWO  words"), (905, "two other"), (906, "é " * 30)]
    for base in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) + str(base) for _ in range(90)]
        for copy in range(rng.randint(1, 7)):
            changed = [w if rng.random() > 0.015 * copy else "new" + str(rng.random()) for w in words]
            rows.append((base * 10 + copy, " ".join(changed)))
    rng.shuffle(rows)
    got = {r["doc_id"]: r for r in near_duplicate_groups(spark, _docs(spark, rows), settings).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == _groups(rows, settings.shingle_words, settings.percent)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert got[900]["n_shingles"] == got[902]["n_shingles"] == 0 and got[903]["component_id"] == 903


def test_large_groups_are_compared_in_blocks(spark):
    """Two chains of copies, each text near the next few only, so that most are apart from the common block."""
    rng = random.Random(6)
    rows = []
    for chain in range(2):
        words = [f"c{chain}w{i}" for i in range(300)]
        for step in range(30):
            rows.append((chain * 100 + step, " ".join(words[step * 5:step * 5 + 120])))
    rng.shuffle(rows)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, _docs(spark, rows), MinHash(block=3)).collect()}
    assert got == _groups(rows, 5, 80) and set(got.values()) == {0, 100}


def test_texts_on_one_template_are_not_compared_in_full(spark, monkeypatch):
    clusters = []

    def confirmed(run, docs, sets, found, settings):
        clusters.append(found.count())
        return confirmed_groups(run, docs, sets, found, settings)

    monkeypatch.setattr(near_duplicates, "confirmed_groups", confirmed)
    template = " ".join(f"page{i}" for i in range(200))
    rows = [(i, f"{template} " + " ".join(f"own{i}.{j}" for j in range(100))) for i in range(3000)]
    found = near_duplicate_groups(spark, _docs(spark, rows))
    assert found.where("kept").count() == 3000 and clusters == [0]


def test_labels_are_joined_once():
    rng = np.random.default_rng(3)
    minima = rng.integers(0, 1 << 32, (320, 5), np.uint32)[:, [0, 1, 2, 0, 1, 1, 3, 4]]
    label = np.array([10, 20, 30, 40, 50, 20, 60, 70])
    assert joining(sketches(minima), label, np.arange(8), 60) == [(10, 40), (20, 50)]
    assert joining(sketches(minima), label, np.array([2, 4]), 60) == [(50, 20)]


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicate_groups(spark, _docs(spark, [])).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    rows = near_duplicate_groups(spark, _docs(spark, [(None, text), (5, text), (5, text), (7, text + " end"), (None, "alone")])).collect()
    assert sorted(str((r["doc_id"], r["component_id"], r["kept"])) for r in rows) == sorted([
        "(None, 5, False)", "(5, 5, True)", "(5, 5, True)", "(7, 5, False)", "(None, None, True)"])


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, one), (5, one), (7, one + " end"), (7, two), (None, two), (None, three), (None, three), (None, one), (8, ""), (9, "")]
    kept = keep_one_of_each_group(spark, _docs(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "component", "_plan", "source"]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(5, one), (7, two), (None, three), (8, ""), (9, "")], key=str)


def test_overlaps_count_common_and_rare_members():
    rng = np.random.default_rng(1)
    sets = [np.unique(np.concatenate([np.arange(50), rng.integers(100, 400, 60)])).astype(np.uint64) for _ in range(60)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    got = overlaps(sets)
    np.fill_diagonal(got, [len(s) for s in sets])
    assert got.tolist() == want


def test_components_of_long_chains_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (60, 50), (70, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    of = {r["node"]: r["component"] for r in found} | {r["component"]: r["component"] for r in found}
    assert of == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 50: 50, 60: 50, 70: 50}


def test_repeated_lines_go_from_later_documents(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    block = "one short line\nanother short line\nthird one here\nfourth of them\nfifth and last"
    rows = [(1, f"first\n{passage}\nend of first"), (2, f"second\n{passage}\nend of second"), (3, passage), (4, "heading\nown text"),
            (5, "heading\nother text"), (6, None), (7, ""), (8, " \n "), (9, block), (10, block), (11, f"é\n{passage}"), (12, passage + "\n")]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark, _docs(spark, rows)).collect()}
    texts = {i: r["text"] for i, r in found.items()}
    kept = {i: t for i, t in rows if i in (1, 4, 5, 6, 7, 8, 9)}
    assert texts == {**kept, 2: "second\nend of second", 3: "", 10: "", 11: "é\n", 12: ""}
    assert [i for i, r in sorted(found.items()) if r["repeats"]["emptied"]] == [3, 10, 12]
    assert remove_repeated_lines(spark, _docs(spark, [])).count() == 0


def test_passages_of_short_lines_go_wherever_they_stand(spark):
    rng = random.Random(8)
    rows, want = [], {}

    def lines(name, n_words):
        return [" ".join(f"{name}.{i}.{j}" for j in range(n)) for i, n in enumerate(n_words)]

    for k in range(60):
        sizes = [25, 25] + [rng.randint(1, 39) for _ in range(rng.randint(0, 8))]
        rng.shuffle(sizes)
        passage = lines(f"é{k}", sizes)
        for doc_id in (k, 100 + k):
            own = lines(f"own{doc_id}", [rng.randint(1, 30) for _ in range(4)])
            rows.append((doc_id, "\n".join(own[:2] + passage + own[2:])))
            want[doc_id] = rows[-1][1] if doc_id == k else "\n".join(own)
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark, _docs(spark, rows)).collect()}
    assert found == want


def test_a_passage_that_overlaps_itself_keeps_its_first_copy(spark):
    line = "four words a line"
    rows = [(1, "\n".join([line] * 11)), (2, "\n".join([line] * 10)), (3, "\n".join(["own start", *[line] * 25, "own end"]))]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark, _docs(spark, rows)).collect()}
    assert found == {1: "\n".join([line] * 10) + "\n", 2: "", 3: "own start\nown end"}


def test_removed_lines_stand_somewhere_in_a_passage(spark):
    """Texts of few different lines, so that passages overlap each other and themselves."""
    rng, rows = random.Random(12), []
    pool = [" ".join(f"w{k}.{j}" for j in range(rng.choice([4, 12, 23, 45]))) for k in range(14)]
    for i in range(60):
        start = rng.randrange(14)
        text = [pool[(start + k) % 14] for k in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 5]) + rng.choices(pool, k=3)
        rows.append((i, "\n".join([f"own {i}", *text, f"end {i}"])))
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark, _docs(spark, rows)).collect()}
    lost = {r["doc_id"]: r["repeats"]["n_chars"] for r in remove_repeated_lines(spark, _docs(spark, rows)).collect()}
    assert lost == {i: len(t) - len(found[i]) for i, t in rows}
    standing = "\n\n" + "\n\n".join(t.strip("\n") for t in found.values()) + "\n\n"
    removed = 0
    for i, text in rows:
        lines, kept = text.split("\n"), found[i].strip("\n").split("\n")
        counts = {x: lines.count(x) - kept.count(x) for x in set(lines)}
        for gone in (x for x, n in counts.items() if n):
            removed += 1
            runs = ["\n".join(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                    if gone in lines[a:b] and (b - a > 1 or len(gone.split()) >= 40)]
            assert any(f"\n{run}\n" in standing for run in runs), (i, gone)
    assert removed > 100


CLASHING = ["repeats", "_cut", "mixed", "_plan", "_copy", "_kept", "_row_id", "others", "row_key", "spans", "component", "a.b", "none"]


@pytest.mark.parametrize("stage", [cut_repeated_lines, keep_one_of_each_group, mix_sources])
def test_stages_pass_every_column_through(spark, stage):
    texts = [" ".join(f"{i}.{j}" for j in range(30)) for i in range(8)] + [None, ""]
    rows = [(i, t, *[f"{c}{i}" for c in CLASHING], "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *CLASHING, "source"])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == sorted(rows)


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 6)).round(1)
    vectors[50:80] = vectors[20]                                        # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 6), (1020, [float("nan")] * 6), (1030, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (None, [1.0] * 6), (1040, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(spark, table, F.col("vec_id") % 10 == 0, k=4).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in range(0, 700, 10):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        d[q] = np.inf
        best = np.lexsort((np.arange(700), d))[:4]
        assert [got[q][k][0] for k in (1, 2, 3, 4)] == best.tolist()
        assert np.allclose([got[q][k][1] for k in (1, 2, 3, 4)], d[best], rtol=1e-14)
    assert set(got) == set(range(0, 700, 10))
