"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import collections
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventboard.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=7), max_size=30))
def test_sorted_scan_finds_every_neighbour_once(words):
    words = sorted(words)
    want = [(i, j) for i, a in enumerate(words) for j in range(i + 1, len(words)) if one_apart(a, words[j])]
    assert list(spelling.neighbours(words)) == want


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    out = {"committee": 5000, "comittee": 450, "comitee": 30, "comite": 2, "committees": 400, "a": 9, "b": 90, "hôtels": 7,
           "hotels": 70, "hostels": 70, "aaaaaaaa": 3, "aaaaaaa": 40, "aaaaaaaaa": 2, "z" * 900: 2, "z" * 899 + "y": 25}
    return out | {f"station{a}{b}": 2 + ord(a) for a in "abcdef" for b in "abcdef"}


def test_variants_match_comparing_all_pairs(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert sorted(tuple(r) for r in spelling.variants(rows).collect()) == expected(counts)


def test_long_lists_are_dealt_out_again(counts, monkeypatch):
    """Lists of three words at most: pairs are still found once each, in later rounds."""
    monkeypatch.setattr(spelling, "LIST_WORDS", 3)
    columns = ["size", "from", "to", "same", "word", "n"]
    halves = lambda start, end: [(start, (start + end) // 2), ((start + end) // 2, end)]
    windows = [(w, n, size, *half) for w, n in counts.items() for size in (len(w), len(w) - 1) for half in halves(0, size)]
    found, rounds = [], 0
    while windows:
        rows = sorted([size, a, b, w[:a] + w[len(w) - (size - b):], w, n] for w, n, size, a, b in windows if a < b)
        batch = pa.RecordBatch.from_pydict({c: [r[k] for r in rows] for k, c in enumerate(columns)})
        out = [r for part in spelling._compare(iter([batch])) for r in part.to_pylist()]
        found += [(r["word"], r["near"]) for r in out if r["near"] is not None]
        windows = [(r["word"], r["n"], r["size"], *half) for r in out if r["near"] is None for half in halves(r["from"], r["to"])]
        rounds += 1
    assert rounds > 1
    assert sorted(found) == sorted((a, b) for a in counts for b in counts if one_apart(a, b))


def test_words_come_from_whole_texts_with_odd_rows(spark):
    text = "Éclairs ÉCLAIRS 12abcdefgh34 naïveté×naïveté short " + "x" * 9000 + " abcdefgh"
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (2, None, "c"), (3, "", "d"), (None, "abcdefgh", "e")],
                                 "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.word_rows(docs)).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = [w.translate(lower) for w in re.findall("[A-Za-zÀ-ÿ]+", text) if len(w) >= 7] * 2 + ["abcdefgh"]
    assert got == dict(collections.Counter(runs))


def test_no_words_no_variants(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.vocabulary(spelling.word_rows(nothing))).count() == 0
