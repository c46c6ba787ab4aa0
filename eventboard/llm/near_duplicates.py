"""N-gram Jaccard join: documents whose sets of five-word shingles are alike, by adaptive multi-match prefixes.

Two sets with a Jaccard similarity of 0.8 or more share at least ``l`` of the
tokens that come first in any fixed order, if each side looks at its first
``n - ceil(0.8 n) + l`` tokens.  This is used twice:

1. Over all documents, in order of token hashes: a document stays a candidate
   only if enough of its prefix occurs in other documents.  That removes the
   documents that share a passage or nothing.
2. Among candidates that hang together, rarest token first: every document
   lengthens its prefix as far as the estimated cost of its candidates falls,
   and a pair is verified only after as many matches as the shorter
   lengthening asks for.

Documents with equal sets count as one throughout.  Links are followed from
document to document, and those already reached are not compared again, so a
large group of copies costs about its size and not its square.

Passages that many documents share can chain candidates into a family that no
task can hold.  Its sets are then looked at whole: one stays only if four fifths
of it occur in others, and two sets hang together only by a token that is rare
enough for both.  That leaves groups of near copies.  One that still fills
several blocks is linked to its first block, and only sets that may link beyond
what they have reached go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm import words as W
from eventboard.llm.components import components
from eventboard.llm.tables import written
from eventboard.session import checkpointed

NGRAM = 5
#: Shingles that one task compares at once; larger families are cut into blocks.
_TASK_SHINGLES = 2_000_000
_FLUSH_SHINGLES = 500_000


def least_overlap(n):
    """Fewest shingles that a set of ``n`` shares with any set it links to."""
    return (4 * n + 4) // 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes; a shorter text is one shingle, an empty one has none."""
    starts, ends, doc = W.word_spans(data, offsets)
    hashes = W.span_hashes(data, starts, ends, lower=True)
    windows = W.sequence_hashes(hashes, NGRAM)
    first = np.searchsorted(doc, np.arange(len(offsets)))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= NGRAM:
            own = np.sort(windows[a:b - NGRAM + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(W.sequence_hashes(hashes[a:b], int(b - a)) if b > a else windows[:0])
    return sets


def _identity(own: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    return (int(W.mix(own).sum(dtype=np.uint64).view(np.int64)),
            int(W.mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))


def documents_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles`` and the identity ``set_id, set_check`` of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                sets = shingle_sets(data, offsets)
                names = np.array([_identity(s) for s in sets], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names[:, 0]), pa.array(names[:, 1])],
                    ["doc_id", "text_key", "n_shingles", "set_id", "set_check"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_id long, set_check long")


def _extra(n):
    """Matches that the first pass asks for: a tenth of the set."""
    return np.maximum(n // 10, 1)


def _prefixes(docs: DataFrame) -> DataFrame:
    """Prefix tokens in order of their hashes: ``token, set_id, weight``.

    Sets of one block that link to each other form a cluster.  A token that
    several sets of the block hold is known to be shared: it is sent once for
    each cluster, with weight 0, under the id of the cluster's first set.  Two
    more kinds of rows hold clusters together (a token of their own, weight 0)
    and carry, under each set's own id, the shared tokens counted here less the
    number the set needs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in W.text_blocks(batch):
                named = {_identity(s)[0]: s for s in shingle_sets(data, offsets) if len(s)}
                if not named:
                    continue
                ids, sets = np.fromiter(named, np.int64, len(named)), list(named.values())
                n = np.array([len(s) for s in sets])
                length = n - least_overlap(n) + _extra(n)
                tokens = np.concatenate([s[:k] for s, k in zip(sets, length)]).view(np.int64)
                owner = np.repeat(np.arange(len(n)), length)
                order = np.argsort(tokens)
                tokens, owner = tokens[order], owner[order]
                same = np.append(False, tokens[1:] == tokens[:-1])
                shared = same | np.append(same[1:], False)
                balance = np.bincount(owner[shared], minlength=len(n)) - _extra(least_overlap(n))

                first = np.arange(len(n))
                close = np.flatnonzero(balance >= 0)
                if len(close):
                    first[close] = close[link([sets[i] for i in close])]
                members = np.flatnonzero(first != np.arange(len(n)))
                members = np.concatenate([members, np.unique(first[members])])
                cluster_tokens = W.mix(ids[first[members]].view(np.uint64)).view(np.int64)
                known, holder = tokens[shared], first[owner[shared]]
                order = np.lexsort((holder, known))
                known, holder = known[order], holder[order]
                new = np.append(True, (known[1:] != known[:-1]) | (holder[1:] != holder[:-1]))[:len(known)]
                known, holder = known[new], holder[new]
                weights = np.concatenate([np.ones(np.count_nonzero(~shared)), np.zeros(len(known) + len(members)), balance])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([tokens[~shared], known, cluster_tokens, ids])),
                     pa.array(np.concatenate([ids[owner[~shared]], ids[holder], ids[members], ids])),
                     pa.array(weights.astype(np.int32))],
                    ["token", "set_id", "weight"])

    return docs.select("text").mapInArrow(run, "token long, set_id long, weight int")


def candidates(docs: DataFrame) -> DataFrame:
    """Sets that may link to another one, as ``set_id, family``; links never leave a family."""
    own = F.col("token") == F.col("set_id")
    # Grouping and joining by token share one shuffle, as long as both read the same rows and columns of it.
    # The joined groups have no null token, so without this filter only they would be read with one.
    tokens = _prefixes(docs).where("token is not null").repartition("token")
    shared = (tokens.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.min("weight").alias("least"))
              .where("low < high or least = 0").select("token", "low"))
    seen = checkpointed(tokens.join(shared.hint("shuffle_hash"), "token", "left").where(own | F.col("low").isNotNull())
                        .select("token", "set_id", "weight"))
    enough = seen.groupBy("set_id").agg(F.sum("weight").alias("balance")).where("balance >= 0").select("set_id")
    left = checkpointed(seen.where(~own).join(enough, "set_id").select("token", "set_id"))
    left = left.join(left.groupBy("token").agg(F.min("set_id").alias("low")), "token")
    return components(left.where("low < set_id").select(F.col("low").alias("a"), F.col("set_id").alias("b"))).select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))


def link(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the place of the first set that it is linked with, directly or through others."""
    n = np.array([len(s) for s in sets])
    offsets = np.append(0, np.cumsum(n))
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarest = np.empty(len(counts), np.int64)
    rarest[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    frequency = np.sort(counts, kind="stable")
    token = rarest[token]
    for a, b in zip(offsets[:-1], offsets[1:]):
        token[a:b].sort()

    # Lengthen each prefix while the estimated cost falls: list entries read, plus pairs left to verify.
    shortest = n - least_overlap(n) + 1
    extra, length = np.ones(len(n), np.int64), shortest.copy()
    for i in range(len(n)):
        entries = np.cumsum(frequency[token[offsets[i]:offsets[i + 1]]] - 1)
        more = 2 ** np.arange(int(least_overlap(n[i])).bit_length())
        read = entries[shortest[i] + more - 2]
        best = int((read + n[i] * read / more).argmin())
        extra[i], length[i] = more[best], shortest[i] + more[best] - 1

    def lists(alive: np.ndarray):
        """For each token the sets still alive whose prefix holds it."""
        rows = np.flatnonzero(alive)
        own = np.concatenate([token[offsets[i]:offsets[i] + length[i]] for i in rows])
        order = np.argsort(own, kind="stable")
        return np.repeat(rows, length[rows])[order], np.searchsorted(own[order], np.arange(len(frequency) + 1))

    root, alive, marks = np.arange(len(n)), np.ones(len(n), bool), np.zeros(len(frequency), bool)
    holders, at = lists(alive)
    listed = left = len(n)
    for start in range(len(n)):
        if not alive[start]:
            continue
        alive[start], queue = False, [start]
        left -= 1
        while queue and left:
            x = queue.pop()
            own = token[offsets[x]:offsets[x + 1]]
            prefix = own[:length[x]]
            prefix = prefix[at[prefix + 1] > at[prefix]]
            if not len(prefix):
                continue
            met = np.concatenate([holders[at[t]:at[t + 1]] for t in prefix])
            met, matches = np.unique(met[alive[met]], return_counts=True)
            fits = ((matches >= np.minimum(extra[x], extra[met])) & (5 * n[met] >= 4 * n[x]) & (5 * n[x] >= 4 * n[met]))
            marks[own] = True
            for y in met[fits]:
                common = np.count_nonzero(marks[token[offsets[y]:offsets[y + 1]]])
                if 5 * common >= 4 * (n[x] + n[y] - common):
                    alive[y], root[y] = False, start
                    left -= 1
                    queue.append(y)
            marks[own] = False
            if 2 * left < listed and left:
                holders, at = lists(alive)
                listed = left
    return root


def _linked(sets: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all linked sets of each group; rows come sorted by ``group``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, group, size = [], [], None, 0

        def joined() -> pa.RecordBatch:
            names = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names[link(sets)]), pa.array(names)], ["a", "b"])

        for batch in batches:
            for key, name, own in zip(batch["group"].to_pylist(), batch["set_id"].to_pylist(), batch["shingles"]):
                if key != group and size > _FLUSH_SHINGLES:
                    yield joined()
                    ids, sets, size = [], [], 0
                group = key
                ids.append(name)
                sets.append(np.frombuffer(own.as_buffer(), np.int64))
                size += len(sets[-1])
        if ids:
            yield joined()

    return sets.mapInArrow(run, "a long, b long")


def _shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` (``first_id, set_id`` and more columns) with each set's ``shingles``, read again from one of its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                sets = shingle_sets(data, offsets)
                right = [_identity(s)[0] == i for s, i in zip(sets, rows["set_id"].to_pylist())]
                kept = rows.filter(pa.array(right))
                own = pa.array([s.tobytes() for s, r in zip(sets, right) if r], pa.binary())
                yield pa.RecordBatch.from_arrays([*(kept[c] for c in names), own], [*names, "shingles"])

    names = [c for c in chosen.columns if c != "first_id"]
    schema = ", ".join(f"{c} {chosen.schema[c].dataType.simpleString()}" for c in names)
    return (docs.select(F.col("doc_id").alias("first_id"), "text").join(chosen.hint("shuffle_hash"), "first_id")
            .select(*names, "text").mapInArrow(run, f"{schema}, shingles binary"))


def _with_shingles(held: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with each set's ``shingles`` out of ``held``."""
    return held.select("set_id", "shingles").join(chosen.hint("shuffle_hash"), "set_id").select(*chosen.columns, "shingles")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = [np.frombuffer(own.as_buffer(), np.int64) for own in part["shingles"]]
            each = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), part["set_id"].take(each), part["reached"].take(each)],
                                             ["token", "set_id", "reached"])


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens by which a set can hang together with another; rows come sorted by set.

    Linked sets share as many tokens as either's least overlap.  If each leaves
    out less than half as many, the most frequent ones, one of them remains in both.
    """
    ids, tokens, counts, sizes = [], [], [], []

    def kept(last: bool) -> pa.RecordBatch:
        nonlocal ids, tokens, counts, sizes
        i, t, c, n = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, tokens, counts, sizes))
        end = len(i) if last or not len(i) else int(np.searchsorted(i, i[-1]))
        ids, tokens, counts, sizes = ([x[end:]] for x in (i, t, c, n))
        i, t, c, n = i[:end], t[:end], c[:end], n[:end]
        order = np.lexsort((t, c, i))
        i, t, n = i[order], t[order], n[order]
        first = np.searchsorted(i, i)
        total, least = np.searchsorted(i, i, "right") - first, least_overlap(n)
        stays = (total >= least) & (np.arange(len(i)) - first < total - (least - 1) // 2)
        return pa.RecordBatch.from_arrays([pa.array(t[stays]), pa.array(i[stays])], ["token", "set_id"])

    for batch in batches:
        for column, name in ((ids, "set_id"), (tokens, "token"), (counts, "sets"), (sizes, "n_shingles")):
            column.append(batch[name].to_numpy())
        yield kept(False)
    yield kept(True)


def _regrouped(held: DataFrame, wide: DataFrame) -> DataFrame:
    """New, smaller families of the sets ``wide``, whose shingles are ``held``; sets that cannot link beyond those they have ``reached`` are left out."""
    tokens = _with_shingles(held, wide.select("set_id", "reached")).mapInArrow(
        _tokens, "token long, set_id long, reached long").repartition("token")
    shared = (tokens.groupBy("token").agg(F.min("reached").alias("low"), F.max("reached").alias("high"), F.count("set_id").alias("sets"))
              .where("low < high").select("token", "sets"))
    own = tokens.join(shared.hint("shuffle_hash"), "token").select("token", "set_id", "sets")
    left = written(own.join(wide.select("set_id", "n_shingles"), "set_id").repartition("set_id").sortWithinPartitions("set_id")
                   .mapInArrow(_rarest, "token long, set_id long"))
    lows = left.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("token", "low")
    groups = components(left.join(lows, "token").where("low < set_id").select(F.col("low").alias("a"), F.col("set_id").alias("b")))
    return wide.select("set_id", "n_shingles", "reached").join(
        groups.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id")


def _links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all linked sets of ``families`` (``set_id, first_id, n_shingles, family``).

    Documents are read once; later attempts take the shingles of wide families from what was kept.
    """
    def compared(sets: DataFrame, groups) -> DataFrame:
        spread = sets.select("set_id", F.explode(groups).alias("pair"), "family", "shingles")
        return written(_linked(spread.select(F.struct("family", "pair").alias("group"), "set_id", "shingles")
                               .repartition("group").sortWithinPartitions("group")).where("a <> b"))

    block, last = F.col("block"), F.col("blocks") - 1
    alone = F.array(F.lit(0).cast("long"))
    # With the first block: that one meets all others, each of them only it.
    star = F.when(block == 0, F.sequence(F.lit(1).cast("long"), last)).otherwise(F.array(block))
    every = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    edges, held, pending = None, None, families.withColumn("reached", F.col("set_id"))
    for attempt in range(4):
        total = pending.groupBy("family").agg(F.ceil(F.sum("n_shingles") / _TASK_SHINGLES).alias("blocks"))
        sized = written(pending.join(total, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))))
        placed = ["set_id", "family", "blocks", "block"]
        if held is None:
            own = checkpointed(_shingles(docs, sized.select("first_id", *placed)))
            held = own.where("blocks > 1")
        else:
            own = _with_shingles(held, sized.select(*placed))
        found = compared(own.where("blocks = 1"), alone)
        edges = found if edges is None else edges.unionByName(found)
        wide = sized.where("blocks > 1")
        if wide.isEmpty():
            break
        if attempt:
            edges = edges.unionByName(compared(own.where("blocks > 1"), star if attempt < 3 else every))
            joined = components(edges).select(F.col("node").alias("set_id"), "component")
            wide = written(wide.drop("reached").join(joined, "set_id", "left").withColumn("reached", F.coalesce("component", "set_id")))
        if attempt < 3:
            pending = _regrouped(held, wide)
    return edges


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document, one row per input row.

    ``component_id`` is the smallest ``doc_id`` that links reach from the
    document, itself included.  Documents without words link to nothing.  A row
    without an id gets the component of documents with the same shingles, null
    if there are none, and links no others.
    """
    return _labelled(docs).drop("text_key")


def _labelled(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with a hash of each row's text."""
    named = checkpointed(documents_sets(docs))
    classes = named.where("n_shingles > 0").groupBy("set_id", "set_check", "n_shingles").agg(
        F.min("doc_id").alias("first_id"))
    families = checkpointed(candidates(docs).join(classes, "set_id").where("first_id is not null")
                            .select("set_id", "first_id", "n_shingles", "family"))
    joined = components(_links(docs, families))
    merged = (classes.join(joined, classes["set_id"] == joined["node"], "left")
              .select("set_id", "set_check", "first_id", F.coalesce("component", "set_id").alias("component"),
                      F.when(F.col("component").isNull(), F.col("set_check")).alias("apart")))
    smallest = merged.groupBy("component", "apart").agg(F.min("first_id").alias("component_id"))
    labelled = merged.join(smallest, (merged["component"] == smallest["component"])
                           & merged["apart"].eqNullSafe(smallest["apart"])).select("set_id", "set_check", "component_id")
    return named.join(labelled, ["set_id", "set_check"], "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Of rows that repeat both id and text one stays; rows of one id with
    different texts are judged apart.  A row without an id goes if a document
    with an id has the same shingles.  Rows without words all stay.
    """
    marks = checkpointed(_labelled(docs).where("n_shingles > 0").groupBy("doc_id", "text_key").agg(
        F.count("*").alias("n"), F.bool_or(~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("gone"))
        .where("gone or n > 1").withColumnRenamed("doc_id", "id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("key", F.xxhash64("row.text"))
    marked = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    repeated = rows.join(marks.where("not gone"), marked, "left_semi").withColumn("id", F.col("row.doc_id"))
    return (rows.join(marks, marked, "left_anti").select("row")
            .unionByName(repeated.dropDuplicates(["id", "key"]).select("row")).select("row.*"))
