"""Language profiles, centroid clusters and spelling variants against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from bedcount.llm import centroid_clusters, language_id
from bedcount.llm.spelling_variants import letter_runs, spelling_forms


def _grams(text):
    """N-grams of one to three characters, gaps as spaces and only at the ends."""
    letters = [c if c.isalpha() else " " for c in " " + text.lower() + " "]
    found = Counter(c for c in letters if c != " ")
    found.update(a + b for a, b in zip(letters, letters[1:]) if a + b != "  ")
    found.update(a + b + c for a, b, c in zip(letters, letters[1:], letters[2:]) if b != " ")
    return found


def _ranks(counts):
    return {g: sum(m > n for m in counts.values()) for g, n in counts.items()}


def test_languages_match_plain_profiles(spark):
    rng, rows = random.Random(5), []
    syllables = {"aa": ["ba", "do", "mi", "ré"], "bb": ["ba", "du", "mo", "ßo"], "cc": ["xi", "do", "ze"]}
    for i in range(90):
        lang = rng.choice(sorted(syllables))
        words = ["".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 30))]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words).title(), lang, 0.5))
    odd = [(100, None, "aa", 0.0), (101, "", "aa", 0.0), (102, "12 ?!", "bb", 0.0), (103, "ба 漢", None, 0.0), (None, "Ba do", None, 0.0)]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, lang string, score double")
    learned = language_id.learn(docs, usable=docs["doc_id"] < 60)
    found = language_id.identify(docs, learned).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    profiles = {}
    for lang in syllables:
        profiles[lang] = _ranks(sum((_grams(t) for i, t, x, _ in rows[:60] + rows[:2] if x == lang), Counter()))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found}
    for doc_id, text, *_ in rows:
        own = _ranks(_grams(text))
        far = {x: sum(abs(p[g] - n) if g in p else language_id.PROFILE for g, n in own.items()) for x, p in profiles.items()}
        near = sorted(far.values())
        assert far[got[doc_id][0]] == near[0]
        assert got[doc_id][1] == pytest.approx(1 - near[0] / near[1])
    assert np.mean([got[i][0] == x for i, _, x, _ in rows[60:]]) > 0.9
    assert [got[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert got[103] == ("aa", 0.0) and got[None][0] in ("aa", "cc")


def test_languages_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    nothing = language_id.learn(docs)
    assert [tuple(r) for r in language_id.identify(docs, nothing).orderBy("doc_id").collect()] == [(1, "und", 0.0), (2, "und", 0.0)]
    assert language_id.identify(docs.limit(0), nothing).count() == 0


def _plain_clusters(vectors, k, rounds):
    """Lloyd's rounds with every distance computed."""
    ordered = sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points, centroids = np.array([v for _, v in ordered]), [v for _, v in ordered[:k]]
    for number in range(rounds + 1):
        far = ((points[:, None] - np.array(centroids)[None]) ** 2).sum(2)
        nearest = far.argmin(1)
        if number < rounds:
            centroids = [(points[nearest == i].sum(0) // (nearest == i).sum()).tolist() if (nearest == i).any() else c
                         for i, c in enumerate(centroids)]
    return sorted(((i, int(c), int(d)) for (i, _), c, d in zip(ordered, nearest, far.min(1))), key=str), centroids


@pytest.mark.parametrize("scale", [1.0, 5e4])
def test_clusters_match_plain_rounds(spark, scale):
    rng = np.random.default_rng(6)
    points = (rng.normal(size=(8, 3)) * 2)[rng.integers(0, 8, 500)] + rng.normal(size=(500, 3)) * 0.3
    rows = [(i, (v * scale).tolist(), "x") for i, v in enumerate(points)]
    rows += rows[:6] + [(600 + i, rows[7][1], "x") for i in range(9)] + [(None, rows[9][1], "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, 2.0], "x"), (903, [1.0, None, 2.0], "x"), (904, [1.0, float("nan"), 2.0], "x"),
           (905, [1.0, float("-inf"), 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    found, centroids = centroid_clusters.cluster_vectors(spark, table, clusters=12, rounds=4, width=3)
    want, plain = _plain_clusters([(i, np.floor(256 * np.array(v)).astype(np.int64).tolist()) for i, v, _ in rows], 12, 4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want and centroids == plain


def test_few_vectors_make_few_clusters(spark):
    schema = "vec_id long, embedding array<double>"
    one = centroid_clusters.cluster_vectors(spark, spark.createDataFrame([(5, [0.5])], schema), width=1)
    assert [tuple(r) for r in one[0].collect()] == [(5, 0, 0)] and one[1] == [[128]]
    empty, none = centroid_clusters.cluster_vectors(spark, spark.createDataFrame([], schema))
    assert empty.count() == 0 and none == []


def test_bounds_hold_and_save_comparisons():
    rng = np.random.default_rng(7)
    points = (rng.normal(size=(10, 4)) * 900 + rng.normal(size=(2000, 1, 4)) * 60).reshape(-1, 4).astype(np.int64)
    old = points[:10].copy()
    cluster, distance, bound, _ = centroid_clusters.reassign(points, np.full(len(points), -1), np.zeros(len(points)), old)
    new = old + rng.integers(-150, 150, old.shape)
    radius = np.array([np.sqrt(distance[cluster == i].max(initial=0)) for i in range(10)])
    loss = centroid_clusters.bound_losses(old.astype(float), new.astype(float), radius)
    assert (loss < np.sqrt(((new - old) ** 2).sum(1)).max()).any()
    bound = bound - loss[cluster]
    others = np.sqrt(((points[:, None] - new[None]) ** 2).sum(2))
    others[np.arange(len(points)), cluster] = np.inf
    assert (bound <= others.min(1) + 1e-6).all()
    *_, compared = centroid_clusters.reassign(points, cluster, bound, new)
    assert compared < len(points) / 2


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng, words = random.Random(9), []
    for base in ["aabaabaa", "abababab", "éclairage", "zzzzzzzz", "considere", "strassenbahn"]:
        found = {base}
        for _ in range(14):
            w = rng.choice(sorted(found))
            i, new = rng.randrange(len(w) + 1), rng.choice("abzé")
            found.add(rng.choice([w[:i] + w[i + 1:], w[:i] + new + w[i:], w[:i] + new + w[i + 1:]]))
        words += [(w, rng.choice([1, 2, 3, 25, 40, 700])) for w in sorted(found)]
    long = "ab" * 1500
    words += [(long, 30), (long[:2000] + long[2001:], 2), ("a" * 900, 3), ("a" * 901, 3), ("short", 50), (None, 3)]
    # A chain of forms: each ten times as frequent as the one before.
    words += [("wwwwwwwww", 2000), ("wwwwwwwwv", 200), ("wwwwwwwvv", 20), ("wwwwwwvvv", 2)]
    table = spark.createDataFrame([(w, 1) for w, n in words for _ in range(n)], "word string, n int")
    counts = Counter()
    for w, n in words:
        counts[w] += n
    counts = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_forms(spark, table).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert root("wwwwwwvvv") == "wwwwwwwww" and spelling_forms(spark, table.limit(0)).count() == 0


def test_letter_runs_keep_accents_and_lower_ascii_only(spark):
    docs = spark.createDataFrame([(1, "École ÉCOLE x1y\nŁódź", 7), (2, None, 7), (3, "", 7)], "doc_id long, text string, word int")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["École", "École", "x", "y", "ód"]
