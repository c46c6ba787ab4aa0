"""Follow rates against comparing all pairs of events."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventboard.operators.followers import follow_rates

events = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-30, 60), st.sampled_from(["a", "b", "A "])), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None)
@given(events)
def test_follow_rates_match_all_pairs(spark, rows):
    followed = Counter()
    for key, at, kind in rows:
        followed.update({(kind, k) for other, t, k in rows if other == key and 0 < t - at <= 10})
    calls = Counter(kind for _, _, kind in rows)
    table = spark.createDataFrame(rows, "key string, at long, type string")
    got = {(r["first_type"], r["next_type"]): r for r in follow_rates(table, "key", "at", "type", 10).collect()}
    assert {pair: r["followed"] for pair, r in got.items()} == dict(followed)
    for (first, after), r in got.items():
        usual = sum(n for (_, k), n in followed.items() if k == after) / len(rows)
        assert r["calls"] == calls[first] and r["share"] == pytest.approx(followed[first, after] / calls[first])
        assert r["lift"] == pytest.approx(r["share"] / usual)
