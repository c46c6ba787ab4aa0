"""Near duplicates whose candidates hang together in families larger than a task holds."""

from __future__ import annotations

import random

import pytest

from eventboard.llm import near_duplicates
from tests.llm.test_operators import brute_components, prose


@pytest.mark.parametrize("task_shingles", [600, 3000])
def test_chained_families_match_comparing_all_pairs(spark, monkeypatch, task_shingles):
    """Made-up texts: many share one of three passages, some are near copies, and one group of near copies is large."""
    monkeypatch.setattr(near_duplicates, "_TASK_SHINGLES", task_shingles)
    r, texts = random.Random(7), []
    passages = [prose(900 + i, 60) for i in range(3)]
    for i in range(60):
        own = prose(i, 90).split()
        at = r.randrange(len(own))
        texts.append(" ".join(own[:at] + passages[i % 3].split() + own[at:]))
    for group, copies in ((5, 4), (9, 3), (1, 45)):
        words = texts[group].split()
        for _ in range(copies):
            changed = list(words)
            for k in r.sample(range(len(words)), r.randint(0, 4)):
                changed[k] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(changed))
    rows = [(i, t, None) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").repartition(6)
    got = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == sorted(brute_components(rows))
