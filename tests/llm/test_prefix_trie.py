"""The conversation trie against a plain dictionary of prefixes.  All turns are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from eventboard.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node string"


def expected(rows: list[tuple]) -> list[tuple]:
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    sequences = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in own.items()}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(p[:-1] for p in members if p)
    out = []
    for node, convs in members.items():
        below = [p for p in members if p[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if sequences[c] == node)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                    sum(p not in children for p in below), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, rows) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(4)
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.sequences(table)).collect()), key=str)


def test_trie_matches_a_dictionary_of_prefixes(spark):
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", "assistant", None]), r.choice(["hi", "hi there", "", None, "what is it"]))
            for c in r.sample(range(10_000), 300) for t in range(r.randint(1, 5))]
    rows += [(20_000 + c, t, "user", f"turn {t}") for c in range(200) for t in range(3)]  # one common conversation
    rows += [(7, None, "user", "late"), (7, 0, "user", "b"), (7, 0, "user", "a"), (7, 0, "user", "a"), (None, 0, "user", "lost")]
    rows += [(-5, t, "user", "long talk") for t in range(300)]
    assert built(spark, rows) == expected(rows)


def test_shard_walk_gives_every_prefix_once():
    turns = [[bytes([(c >> t) & 1]) for t in range(6)] for c in range(64)]
    nodes = list(prefix_trie.Shard(list(range(64)), turns).walk())
    assert len(nodes) == 127 and len({name for _, _, _, name, _, _ in nodes}) == 127
    assert [members.bit_count() for _, depth, _, _, members, _ in nodes if depth == 5] == [2] * 32


@pytest.mark.parametrize("turns", [[], [[]], [[b"a"], []]])
def test_conversation_without_turns_ends_at_the_root(spark, turns):
    schema = "conv_id long, turns array<struct<key:binary,words:long>>"
    rows = [(i, [(k, 3) for k in t]) for i, t in enumerate(turns)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).orderBy("depth").collect()
    assert [(r["depth"], r["n_convs"]) for r in got] == [(0, len(turns)), (1, 1)][:len(set(map(len, turns)))]
