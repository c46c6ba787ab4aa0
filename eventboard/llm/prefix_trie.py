"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node of the trie is a distinct sequence of first turns.  Conversations are
taken in shards of bounded size.  A shard keeps a vertical index: for every
position and turn a bitmap of the conversations that have this turn there.  A
depth-first walk intersects a node's bitmap with these postings; each
intersection is a child, its set bits are counted, and conversations that end
at the node are listed.  Nodes of different shards are the same when a
fingerprint of their turns is equal, and are merged by adding up.

A node belongs to its smallest conversation.  A conversation that owns a node
owns everything it has below, so one number per conversation tells where its
own part begins.  Only the shard that holds the owner counts a node as
distinct, which makes sums over subtrees add up across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm.tables import written

#: A shard ends after so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 1024, 1 << 16
_ROOT = bytes(16)
_WORD = r"[^\x20\x09-\x0D]+"


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as the fingerprint ``key`` of role and text and its number of ``words``.

    Turns are ordered by ``turn`` (null first); rows of one number by role, then
    text, and repeated rows all stay.  A null role or text counts as empty; rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Texts themselves are moved only where they decide the order.
    tied = written(rows.groupBy("conv_id", "turn").count().where("count > 1")
                   .select(F.col("conv_id").alias("tied_id"), F.col("turn").alias("tied_turn"), F.lit(True).alias("tied")))
    rows = rows.join(tied, (F.col("conv_id") == F.col("tied_id")) & F.col("turn").eqNullSafe(F.col("tied_turn")), "left")
    key = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    entry = F.struct("turn", F.when(F.col("tied"), F.struct("role", "text")).alias("order"), key.alias("key"),
                     F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    return (rows.select("conv_id", entry.alias("entry")).groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns")))


@dataclass
class Shard:
    """Some conversations in ascending order of id, and the trie that they form alone."""

    ids: list[int] = field(default_factory=list)
    turns: list[list[bytes]] = field(default_factory=list)
    rows: list[dict] = field(default_factory=list)

    def walk(self) -> Iterator[tuple[int, int, int, bytes, int, int]]:
        """Each node as (parent's number, depth, first conversation, fingerprint, members, those that end there).

        Conversations are numbered by place in the shard, members are bitmaps, and
        a parent comes before its children.
        """
        postings: dict[tuple[int, bytes], int] = {}
        longer = [0] * (max(map(len, self.turns)) + 1)
        for i, own in enumerate(self.turns):
            for at, turn in enumerate(own):
                postings[at, turn] = postings.get((at, turn), 0) | 1 << i
                longer[at] |= 1 << i
        number, stack = 0, [((1 << len(self.ids)) - 1, 0, _ROOT, -1)]
        while stack:
            members, depth, name, parent = stack.pop()
            rest = members & longer[depth]
            yield parent, depth, _lowest(members), name, members, members ^ rest
            while rest:
                turn = self.turns[_lowest(rest)][depth]
                child = rest & postings[depth, turn]
                rest ^= child
                stack.append((child, depth + 1, hashlib.md5(name + turn).digest(), number))
            number += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    rows, size = [], 0

    def shard() -> Shard:
        rows.sort(key=lambda r: r["conv_id"])
        return Shard([r["conv_id"] for r in rows], [[t["key"] for t in r["turns"]] for r in rows], rows)

    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            size += len(row["turns"])
            if len(rows) >= SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                yield shard()
                rows, size = [], 0
    if rows:
        yield shard()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, columns), schema.types)], schema.names)


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("extended", pa.bool_()),
                        ("ends", pa.list_(pa.int64()))])
    for shard in _shards(batches):
        yield _batch([(name, depth, shard.ids[first], members != ends, [shard.ids[i] for i in _places(ends)] or None)
                      for _, depth, first, name, members, ends in shard.walk()], schema)


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("branch_of", pa.binary()),
                        ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])
    for shard in _shards(batches):
        parents, rows = [], []
        for parent, depth, first, name, members, _ in shard.walk():
            c, n = shard.rows[first], members.bit_count()
            owned = c["top"] is not None and depth >= c["top"]
            words = c["turns"][depth - 1]["words"] if depth else 0
            branch = rows[parent][0] if owned and depth and depth == c["top"] else None
            leaf = owned and c["leaf"] and depth == len(c["turns"])
            parents.append(parent)
            rows.append([name, depth, shard.ids[first], branch, n, 0, int(leaf), (n - owned) * words])
            if depth:
                rows[parent][5] += owned
        for i in range(len(rows) - 1, 0, -1):
            above = rows[parents[i]]
            above[6] += rows[i][6]
            above[7] += rows[i][7]
        yield _batch(rows, schema)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over its lists of ids, which come in ascending order."""
    schema, last, sha = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]), None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != last:
                if sha:
                    done.append((last, sha.hexdigest()))
                last, sha = node, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(",".join(map(str, ends)).encode())
        yield _batch(done, schema)
    if sha:
        yield _batch([(last, sha.hexdigest())], schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conversations`` (``conv_id``, each once, and ``turns`` as :func:`sequences` gives them).

    ``conv_id``: the node's smallest member; ``depth``: its number of turns, 0 for
    the root; ``parent_conv_id``: the same of its parent, null for the root;
    ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in its
    subtree, itself included; ``saved_tokens``: words that need no second
    processing when every node of the subtree is processed once; ``ends_sha256``:
    SHA-256 of the comma-joined, ascending ids of members that end at the node.
    A conversation without turns is a member of the root only.  Without
    conversations there are no nodes.

    A conversation's turns are held together, at some 24 bytes a turn.  Ids that
    end at one node are hashed in one stream, as the hash demands, in lists of a
    shard at most.
    """
    conversations = written(conversations)
    # Shards of ascending ids, so that lists of ids follow one another without overlap.
    ordered = conversations.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    found = written(ordered.mapInArrow(_find_nodes, "node binary, depth long, conv_id long, extended boolean, ends array<long>"))
    owned = (found.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("extended").alias("extended"))
             .groupBy("conv_id").agg(F.min("depth").alias("top"), F.bool_or(~F.col("extended")).alias("leaf")))
    counted = conversations.join(owned, "conv_id", "left").mapInArrow(
        _count_nodes, "node binary, depth long, conv_id long, branch_of binary, n_convs long, n_children long, n_leaves long, saved_tokens long")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = written(counted.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("branch_of").alias("branch_of"),
        *[F.sum(c).alias(c) for c in sums]))
    ends = (found.where("ends is not null").select("node", "ends", F.col("ends")[0].alias("first"))
            .repartition("node").sortWithinPartitions("node", "first").select("node", "ends")
            .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    # Below the place where a conversation's own part begins, it owns the parent too.
    inner = nodes.where("branch_of is null").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    above = nodes.select(F.col("node").alias("branch_of"), F.col("conv_id").alias("parent_conv_id"))
    branches = nodes.where("branch_of is not null").join(above, "branch_of").select(*inner.columns)
    return (inner.unionByName(branches).join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
