"""Secrets in documents. All passwords, tokens and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from pyspark.sql import functions as F

from claimstar.llm import secrets
from claimstar.llm.char_network import CharNetwork
from claimstar.llm.secrets import find_secrets, pattern_spans


def test_patterns():
    texts = {
        'é Token = "abc123" x': [(2, 17, 0)],
        "secret=token:abcdefg": [],  # "token" is too short a value, and used up
        "API_KEY: aaaaaa api-key=bbbbbb ſecret=cccccc": [(0, 15, 0)],
        "AKIA" + "A1" * 8 + " AKIA" + "A1" * 7: [(0, 20, 1)],
        "x" + "0a" * 12 + "G" + "0" * 23: [(1, 25, 2)],
        "password=" + "ab12" * 6: [(0, 33, 0), (9, 33, 2)],
    }
    for text, spans in texts.items():
        assert pattern_spans(text) == spans, text


def test_gradients_equal_differences():
    pick = np.random.default_rng(2)
    net = CharNetwork()
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    codes, marks, labels = pick.integers(0, 127, (6, 20)), pick.integers(0, 2, (6, 20)), np.array([0, 1, 1, 0, 1, 0])

    def loss():
        scores = net._forward(codes, marks)[3]
        return np.mean(np.log1p(np.exp(scores)) - labels * scores)
    for name, g in net._gradients(codes, marks, labels).items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        was = net.weights[name][place]
        net.weights[name][place] = was + 1e-3
        up = loss()
        net.weights[name][place] = was - 1e-3
        assert np.isclose((up - loss()) / 2e-3, g[place], rtol=0.02, atol=1e-5), name
        net.weights[name][place] = was


def test_network_adds_secrets_that_patterns_miss(make_docs, prose):
    pick = random.Random(7)

    def key(n=40):
        return "".join(pick.choices("0123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz", k=n))
    rows = [(i, f'{prose(i, 20)} token = "{key()}" {prose(i + 1, 20)}', "a") for i in range(300)]
    rows += [(i, f"{prose(i, 20)} user.{i}@mail{i % 9}.example.com {prose(i + 1, 20)}", "a") for i in range(300, 600)]
    rows += [(i, f'{prose(i, 20)} credential = "{key()}" {prose(i + 1, 20)}', "a") for i in range(600, 650)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "x " * 50_000 + "password: abcdef", "a"), (902, "x", "a")]
    found = {}
    for r in find_secrets(make_docs(rows)).collect():
        found.setdefault(r["doc_id"], []).append(r)
    assert all(found[i][0]["n_assign"] == 1 and found[i][0]["n_network"] == 0 for i in range(300))
    assert sum(found[i][0]["n_network"] for i in range(300, 600)) <= 3
    assert sum(found[i][0]["n_network"] for i in range(600, 650)) >= 45
    text, spans = rows[610][1], found[610][0]["spans"]
    start = text.index('"') + 1
    assert spans == f"network:{start}:{start + 40}"
    empty = hashlib.sha256(b"").hexdigest()
    assert [found[i][0][4:6] for i in (900, 901)] == [(empty, "")] * 2
    assert sorted(r["spans"] for r in found[902]) == ["", "assign:100000:100016"]
    assert find_secrets(make_docs([])).collect() == []


def test_every_different_candidate_is_learned_from(spark, monkeypatch):
    # Made-up windows, more than one copy of the network reads. The last 50 secrets have a form of their own.
    monkeypatch.setattr(secrets, "PART", 700)
    windows = spark.range(1800).select(
        F.encode(F.rpad(F.concat(F.lit(" " * secrets.BEFORE), F.when(F.col("id") % 2 == 0, F.concat(F.lit("mail."), F.col("id")))
                                 .when(F.col("id") < 1700, F.sha2(F.col("id").cast("string"), 256))
                                 .otherwise(F.upper(F.sha2(F.col("id").cast("string"), 256)))), secrets.WINDOW, " "), "UTF-8").alias("window"),
        F.when(F.col("id") % 2 == 0, -1).when(F.col("id") < 1700, 0).otherwise(1).alias("kind"), (F.col("id") % 3).cast("int").alias("fold"))
    counted, count = [], secrets._counted
    monkeypatch.setattr(secrets, "_counted", lambda scored: counted.append(count(scored)) or counted[-1])
    judge = secrets.train_judge(windows)
    # Calibration counts every window that was kept out: 300 others and 300 secrets.
    assert counted[-1][2].sum() == 600
    shown = [bytes(r["window"]) for r in windows.where("kind = 1").collect()]
    assert (judge.probabilities(shown) >= judge.threshold).mean() >= 0.9
