"""Quality, toxicity and secrets on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from bedcount.llm import document_rules, quality_classifier, toxicity
from bedcount.llm.boosting import fit
from bedcount.llm.secret_scan import confirmed_spans, scan_documents, secret_report

WORDS = [a + b + c for a in ("ba", "de", "ki", "lo") for b in ("ra", "ne", "ti", "mo", "su") for c in ("n", "s", "", "lle")]


def _corpus(spark, n=400):
    """Clean texts, texts full of symbols (quality 0), and texts with invented insults (toxic 1)."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(60, 200))]
        bad, toxic = i % 4 == 0, i % 4 == 1
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grubblort", "snarfwit"])
        docs.append((i, " ".join(w + "$$$" if bad else w for w in words), "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(n, None, "x"), (n + 1, "", "x"), (None, "ba ra", "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + labels[:3] + [(None, 1, 1), (n, None, None)], "doc_id long, quality int, toxic int"))


def test_models_learn_and_score_every_row(spark):
    docs, labels = _corpus(spark)
    model = quality_classifier.train(docs, labels, usable=labels["doc_id"] < 200)
    score = {r["doc_id"]: r["score"] for r in quality_classifier.score_documents(docs, model).collect()}
    assert len(score) == 403 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.3) == (i % 4 != 0) for i in range(200, 400)]) > 0.97
    found = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == 403
    assert np.mean([r["toxic"] == (r["doc_id"] % 4 == 1) for r in found if r["doc_id"] is not None and r["doc_id"] < 400]) > 0.97
    assert not any(r["toxic"] for r in found if r["doc_id"] is None or r["doc_id"] >= 400)


def test_models_without_labels(spark):
    docs, labels = _corpus(spark, 8)
    none = labels.where("false")
    assert quality_classifier.score_documents(docs, quality_classifier.train(docs, none)).count() == 11
    assert not any(r["toxic"] for r in toxicity.score_documents(docs, toxicity.train(docs, none)).collect())
    assert document_rules.judge_documents(spark, docs, none).where("kept").count() == 8


def test_rules_keep_good_documents_and_their_columns(spark):
    docs, labels = _corpus(spark)
    judged = {r["doc_id"]: r["kept"] for r in document_rules.judge_documents(spark, docs, labels).collect()}
    assert np.mean([judged[i] == (i % 4 != 0) for i in range(400)]) > 0.97 and not judged[400]
    kept = document_rules.keep_good_documents(spark, docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, k in judged.items() if k)


def test_statistics_match_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", " \n", "a b c a b c", "x\n x\nx\n\n\nx"] + [
        "".join(rng.choice(["a ", "b ", "é", "# ", "\n", "\t", "<|"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    counts = document_rules.statistics(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + s for k, w in enumerate(windows) if often[w] > 1 for s in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(counts[c][i]) for c in document_rules.COUNTS[:5]) == want, text


def test_trees_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((600, 3))
    y = (x[:, 0] + 0.4 * np.sin(12 * x[:, 1]) + 0.2 * rng.normal(size=600) > 0.5).astype(float)
    trees = fit(x, y, np.array([1, -1, 0]))
    assert np.mean((trees.score(x) > 0.5) == y) > 0.8
    grid = np.repeat(rng.random((50, 3)), 40, 0)
    for column, sign in ((0, 1), (1, -1)):
        moved = grid.copy()
        moved[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(trees.score(moved).reshape(50, 40), axis=1) >= -1e-12).all()


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_structure_confirms_keys_and_tokens(spark):
    # None of these are real credentials; the key and the token are built here.
    key = _der(0x30, _der(2, b"\0") + _der(2, bytes(range(1, 200))) + _der(4, b"x" * 40))
    plain = base64.b64encode(key).decode()
    lines = "\n".join(plain[i:i + 64] for i in range(0, len(plain), 64))
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'test'})}.c2lnbmF0dXJl"
    pem = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----"
    assert confirmed_spans(f"é {plain} end") == [(2, 2 + len(plain), "key")]
    assert [pem[a:b] for a, b, _ in confirmed_spans(pem)] == [lines]
    assert confirmed_spans("see " + signed) == [(4, 4 + len(signed), "signed")]
    assert [k for *_, k in confirmed_spans(key.hex())] == ["key"]
    unsigned = f"{part({'typ': 'x', 'pad': 'long enough'})}.{part({})}.abc"
    assert confirmed_spans(base64.b64encode(bytes(90)).decode() + " " + unsigned) == []
    texts = [None, "", "Token = 'abc'", "é PASSWORD: \"hunter22\" ok", "AKIA" + "Z" * 16, "f" * 30, signed]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in scan_documents(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [("assign", 2, 21)], 4: [("access", 0, 20)], 5: [("hex", 0, 30)],
                     6: [("signed", 0, len(signed))]}


def test_keys_are_found_in_every_layout():
    # The keys are made up: only their structure is that of a private key.
    der = _der(0x30, _der(2, b"\0") + _der(0x30, b"abcdef") + _der(4, bytes(range(256)) * 2))
    string = lambda b: len(b).to_bytes(4, "big") + b
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(b"p" * 51) + string(b"q" * 130)
    for key in (der, _der(0x30, _der(2, b"\1") + _der(4, b"k" * 40)), ssh):
        plain = base64.b64encode(key).decode()
        rows = [plain[i:i + 64] for i in range(0, len(plain), 64)]
        for between, name in (("\n", "lines"), ("\r\n", "lines"), ("\\n", "escaped"), ("\\r\\n", "escaped"), ("\n    ", "indented"), ("\n\t", "tabs")):
            text = f"é -----BEGIN PRIVATE KEY-----{between}{between.join(rows)}{between}-----END PRIVATE KEY----- x"
            assert [text[a:b] for a, b, _ in confirmed_spans(text)] == [between.join(rows)], name
        for before, after in (("path/", ""), ("word", " end"), ("x=", "/more"), ("-", "\nnext line"), ("", "A")):
            text = before + plain + after
            assert [text[a:b] for a, b, k in confirmed_spans(text)] == [plain], (before, after)
        assert confirmed_spans(plain[:-8]) == []
    text = "0f30" + der.hex().upper() + "30"
    assert [(a, b) for a, b, _ in confirmed_spans(text)] == [(4, len(text) - 2)]


def test_short_tokens_need_no_mark_beside_them(spark):
    part = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    texts = [f"x {part(header)}.e30.{end}" for header in ('{"alg":"none"}', '{ "alg": "none" }', '{\n "alg": "none"}') for end in ("", "c2ln")]
    texts.append(f"eyJhbGci.{part('[1]')}.x eyJ_{part(json.dumps({'alg': 'x'}))}.e30.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in scan_documents(docs).collect()}
    assert all(found[i] == [("signed", 2, len(t))] for i, t in enumerate(texts[:-1]))
    assert [texts[-1][a:b] for _, a, b in found[len(texts) - 1]] == [part(json.dumps({"alg": "x"})) + ".e30."]


def test_report_states_the_plain_patterns(spark, tmp_path):
    """Random texts against a plain restatement of the three patterns."""
    rng = random.Random(11)
    pieces = ["password", "PassWord", "token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abc", "Z9/+", "AKIA", "ABCDEFGH1234", "\n", "é",
              "deadbeef", "0123456789", "f", "=secret", "-", "."]
    texts = [None, ""] + ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    for r in secret_report(spark, str(tmp_path)).collect():
        text = texts[r["doc_id"]] or ""
        found = {"assign": [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 6],
                 "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}
        order = sorted((a, list(found).index(k), f"{k}:{a}:{b}") for k, spans in found.items() for a, b in spans)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(map(len, found.values()))
        assert r["base_sha256"] == hashlib.sha256(",".join(x for *_, x in order).encode()).hexdigest()
