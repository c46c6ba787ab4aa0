"""Very long tokens and very many detections take time in proportion.  All input is made up for the test."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from eventboard.llm import licenses, secrets


def test_many_license_mentions_in_one_text():
    rules, one = licenses.build_rules(), "under the mit license and the apache license version 2 0 "
    few = licenses.detect(one.strip(), rules)
    start = time.perf_counter()
    many = licenses.detect((one * 20_000).strip(), rules)
    assert len(many) == 20_000 * len(few)
    assert time.perf_counter() - start < 60


def test_detections_within_stronger_ones_are_left_out():
    rules, r = licenses.build_rules(), random.Random(2)
    words = "released under the mit license apache version 2 0 gnu general public creative commons attribution 4 bsd 3 clause".split()
    for _ in range(200):
        text = " ".join(r.choice(words) for _ in range(60))
        present = set(text.split())
        found = [(m.start(), m.end(), rule) for rule in rules if not rule.keywords.isdisjoint(present) for m in rule.pattern.finditer(text)]
        found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label))
        kept = []
        for start, end, rule in found:
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        assert licenses.detect(text, rules) == sorted(kept, key=lambda d: d[:2])


def test_a_token_of_a_million_characters(spark):
    r = random.Random(1)
    token = "".join(r.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(1_000_000))
    model = ",".join(str(round(r.uniform(-1, 1), 4)) for _ in range(128 * 128))
    ratios, start = [float(x) for x in model.split(",")], time.perf_counter()
    table = spark.createDataFrame([(token,), (token[:50],)], "token string").repartition(2)
    got = {r["n"]: r["ratio"] for r in table.select(F.length("token").alias("n"), secrets.log_ratio(F.col("token"), model).alias("ratio")).collect()}
    for text in (token, token[:50]):
        total = sum(ratios[ord(a) * 128 + ord(b)] for a, b in zip(text, text[1:]))
        assert abs(got[len(text)] - total / (len(text) - 1)) < 1e-9
    assert time.perf_counter() - start < 60
