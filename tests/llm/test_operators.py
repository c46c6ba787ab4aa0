"""Corpus operators against plain Python versions, on small tables with odd rows.

All texts, secrets and license lines here are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventboard.llm import (attention, components, licenses, line_dedup, lm_scores, mixing, near_duplicates, quality,
                            secrets, sentencepieces, vector_search, warc)

SCHEMA = "doc_id long, text string, source string, n_words string, kept string, copies string"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    words = ["".join(r.choice("aeioubcdfglmnrst") for _ in range(r.randint(2, 9))) for _ in range(n)]
    return "".join(w + r.choice([" ", " ", " ", "  ", "\n", "\t"]) for w in words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = prose(1, 300)
    near = base.replace(" ", " changed ", 1)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, base), (7, base), (7, base), (8, near),
            (None, near), (9, base + prose(2, 300)), (10, prose(3, 20_000)), (11, "é ñ 日本 " * 40), (12, "#$ " * 90),
            (13, prose(4, 80)), (14, prose(5, 120).upper())]
    return [(i, t, None if k % 5 == 0 else f"s{k % 3}") for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in texts], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        n = min(len(words), 5)
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)]


def test_near_duplicates_match_comparing_all_pairs(spark, texts, docs, nothing):
    key = lambda r: (r[0] is None, r)
    got = [tuple(r) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=key) == sorted(brute_components(texts), key=key)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {1, 2, 3, 4, 6, 9, 10, 11, 12, 13, 14}


def test_link_follows_chains_and_large_groups():
    r = np.random.default_rng(1)
    base = np.unique(r.integers(0, 1 << 40, 100))
    sets = [np.sort(np.append(np.delete(base, r.integers(0, 95, k)), r.integers(1 << 41, 1 << 42, k))) for k in r.integers(0, 14, 200)]
    sets += [np.unique(r.integers(1 << 43, 1 << 44, 50)) for _ in range(20)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 5 * common >= 4 * (len(a) + len(b) - common):
                group = [group[j] if g == group[i] else g for g in group]
    root = near_duplicates.link(sets)
    assert len(set(zip(group, root))) == len(set(group)) == len(set(root))


def test_families_of_several_blocks_are_linked_whole(docs, monkeypatch):
    whole = sorted(map(str, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "_TASK_SHINGLES", 200)
    reads, read = [], near_duplicates._shingles
    monkeypatch.setattr(near_duplicates, "_shingles", lambda *args: reads.append(args) or read(*args))
    assert sorted(map(str, near_duplicates.near_duplicates(docs).collect())) == whole
    assert len(reads) == 1, "texts are shuffled once, however often families are divided"


def test_prefixes_are_computed_and_shuffled_once(docs, monkeypatch):
    steps, checkpointed = [], near_duplicates.checkpointed
    monkeypatch.setattr(near_duplicates, "checkpointed", lambda df: steps.append(df) or checkpointed(df))
    near_duplicates.candidates(docs)
    assert "ReusedExchange" in steps[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("parts", [1, 4])
def test_no_near_copy_of_a_large_group_is_lost(spark, parts):
    r, rows = random.Random(6), []
    for group in range(12):
        base = prose(100 + group, 120).split()
        for copy in range(3 * group + 1):
            own = [*base]
            if copy:
                own[r.randrange(len(own))] = f"changed{copy}"
            rows.append((len(rows), " ".join(own), None))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").repartition(parts)
    assert sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect()) == brute_components(rows)


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (3, None), (3, None)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (None, b), (2, c), (3, None), (3, None)]))


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame([*path, *[(100, k) for k in range(101, 140)], (200, 200)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 140)}, 200: 200}


def test_statistics_match_plain_counts(texts, docs, nothing):
    def plain(text):
        text = text or ""
        words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
    got = quality.assess(docs, None)
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r) for r in got.select("doc_id", *quality.COUNTS).collect()), key=key) == sorted(
        ((i, *plain(t)) for i, t, _ in texts), key=key)
    assert {r["doc_id"] for r in got.where("kept").collect()} == {6, 7, 8, None, 9, 10, 13, 14}
    assert quality.assess(nothing, None).count() == 0


def test_trees_learn_and_keep_their_direction():
    r = np.random.default_rng(0)
    x = r.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.7).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((trees.score(x[2000:]) > 0) == y[2000:]).mean() > 0.9
    grid = np.repeat(x[:50, None], 30, 1)
    grid[:, :, 0] = np.linspace(0, 1, 30)
    assert (np.diff(trees.score(grid.reshape(-1, 3)).reshape(50, 30)) <= 1e-9).all()


def test_quality_rules_reject_labelled_junk(spark, nothing):
    good = [(i, prose(i, 100)) for i in range(200)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i, 100).split())) for i in range(200)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + junk)[::2]] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep(docs, quality.train(docs, labels)).collect()}
    assert len(kept & set(range(200))) >= 195 and not kept & set(range(1000, 1200))
    assert quality.train(docs, labels.where("quality = 1")) is None and quality.train(nothing, labels) is None


def test_shared_lines_stay_in_one_document_only(spark, nothing):
    rows = [(i, f"own line {i}\n  Accept all cookies \n\nshared by two {i // 2}", f"site{i}") for i in range(8)]
    rows += [(20, None, "site1"), (21, "Accept all cookies", None), (None, "Accept all cookies\nx", "site2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in line_dedup.clean(docs, min_sites=5).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["removed_lines"] == 0
    assert got[3]["text"] == "own line 3\n\nshared by two 1" and got[3]["left_words"] == 7
    assert got[20]["text"] is None and got[21]["left_words"] == 0 and got[None]["text"] == "x"
    assert line_dedup.clean(docs, min_sites=9).where("removed_lines > 0").count() == 0
    assert line_dedup.clean(nothing).count() == 0


def test_secret_patterns_match_plain_search(spark, nothing):
    key, hexed = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    rows = ["", None, f'é Token = "{hexed}" and {key}', "password: token: longsecretvalue12", "api_key='short' secret=abcdefghijkl",
            f"{hexed[:15]} {hexed[:16]}x {key[:17]}", "passwd=====abcdefgh " + hexed]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    want = {}
    for i, text in enumerate(rows):
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                 for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS)
                 for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
        want[i] = [s[2] for s in sorted(spans)]
    model = secrets.train(secrets.sample_tokens(docs))
    assert {r["doc_id"]: r["base_spans"] for r in secrets.scan(docs, model).collect()} == want
    assert secrets.scan(nothing, secrets.train(secrets.sample_tokens(nothing))).count() == 0


def test_markov_models_tell_random_strings_from_identifiers(spark):
    r = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_ = lambda: "".join(r.choice(letters) for _ in range(32))
    plain = lambda: "_".join(r.choice(["get", "user", "name", "index", "value", "page", "config", "handler"]) for _ in range(6))
    samples = spark.createDataFrame([(f(), f is random_) for f in (random_, plain) for _ in range(300)], "token string, secret boolean")
    fresh = [(i, f"call {(random_ if i % 2 else plain)()} now") for i in range(100)]
    found = secrets.scan(spark.createDataFrame(fresh, "doc_id long, text string"), secrets.train(samples))
    hits = {r["doc_id"] for r in found.where("size(spans) > 0").collect()}
    assert hits <= set(range(1, 100, 2)) and len(hits) >= 48


def test_top_k_matches_comparing_all(spark):
    r = np.random.default_rng(2)
    x = np.vstack([r.normal(size=(400, 8)), np.zeros((3, 8)), np.ones((6, 8))])
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = collections.defaultdict(list)
    for row in vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 399")).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    whole = np.floor(256 * x).astype(int)
    for q, hits in got.items():
        others = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(x)) if i != q)[:5]
        assert hits == [(k + 1, i, -s) for k, (s, i) in enumerate(others)]
    assert len(got) == 29
    assert vector_search.top_k(vectors.where("false"), vectors.where("false")).count() == 0
    assert vector_search.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id < 3")).count() == 6


def test_best_first_search_compares_few_of_clustered_vectors(spark):
    r = np.random.default_rng(5)
    x = np.floor(256 * (r.normal(size=(40, 16))[np.arange(3000) % 40] + 0.02 * r.normal(size=(3000, 16)))).astype(int)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, vector array<long>")
    radius2 = float((x * x).sum(1).max())
    stored, (centre, centre_up, radii, blocks) = vector_search.build(vectors, radius2, page_size=3000)
    assert len(centre) == 1
    nodes = vector_search._load(stored.toPandas())
    assert sorted(nodes.ids) == list(range(3000)) and (nodes.apart <= np.repeat(nodes.radii, np.diff(nodes.starts))).all()
    compared = 0
    for q in range(0, 3000, 100):
        query = x[q].astype(float)
        to_page = np.sqrt(2 * radius2 - 2 * (centre[0] @ query) * np.sqrt(radius2 / (query @ query)))
        ids, scores, n = vector_search.best_first(q, query, to_page, -np.inf, nodes, 5, radius2)
        assert list(zip(-scores, ids)) == sorted((-int(x[q] @ x[i]), i) for i in range(3000) if i != q)[:5]
        compared += n
    assert compared < 30 * 3000 / 2


@pytest.mark.parametrize("least", [-np.inf, 0])
def test_a_query_that_opens_most_nodes_reads_them_in_few_steps(least):
    class Counted:
        reads = 0

        def __getitem__(self, rows):
            self.reads += 1
            return x[rows]

    x = np.floor(256 * np.random.default_rng(8).normal(size=(640, 24)))
    x[5] = x[7]
    radius2 = float((x * x).sum(1).max())
    up, heads = vector_search._lift(x, radius2), slice(None, None, 10)
    between = vector_search._distances(x, up, x[heads], up[heads], radius2)
    apart = between[np.arange(640), np.arange(640) // 10]
    vectors, query = Counted(), x[3]
    nodes = vector_search.Nodes(x[heads], apart.reshape(64, 10).max(1), between[0], np.arange(0, 641, 10), np.arange(640), vectors, apart)
    to_page = np.sqrt(2 * radius2 - 2 * (x[0] @ query) * np.sqrt(radius2 / (query @ query)))
    ids, scores, _ = vector_search.best_first(3, query, to_page, least, nodes, 5, radius2)
    assert list(zip(-scores, ids)) == sorted((-(x[i] @ query), i) for i in range(640) if i != 3)[:5]
    assert vectors.reads <= 7


def test_top_k_fills_up_short_vectors_and_asks_once_per_id(spark):
    rows = [(1, [2, 1]), (1, [2, 1]), (2, [3]), (3, []), (4, [0, 5, 7])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id = 1"), k=2).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 6), (1, 2, 4, 5)]


def test_large_components_count_and_inexact_scores_fail(spark):
    rows = [(1, [2e12]), (2, [1.0]), (3, [float("inf")]), (4, [float("-inf")]), (5, [float("nan")]), (6, [None])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    assert [tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id = 2")).collect()] == [(2, 1, 1, 2 * 10 ** 12)]
    with pytest.raises(ValueError, match="exact"):
        vector_search.top_k(vectors, vectors)


def test_warc_derivatives_refer_to_their_response(spark):
    page = ("<html lang='en'><head><title>A &amp; B</title><script>no()</script></head><body><p>One  two</p>"
            "<a href='/x'>three</a><p>caf&eacute;</body>")
    rows = [("<urn:1>", "http://a/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\nserver: t", page),
            (None, None, None, None, None), ("<urn:3>", "http://b/", None, "", "<![x <p")]
    got = warc.derive(spark.createDataFrame(rows, warc.RESPONSE_SCHEMA)).collect()
    assert len(got) == 6 and len({r["record_id"] for r in got}) == 6
    text = next(r for r in got if r["refers_to"] == "<urn:1>" and r["record_type"] == "conversion")
    assert text["content"] == "One two\nthree\ncafé" and text["headers"] == {"server": "s\nt"}
    assert text["block_digest"] == warc.digest(text["content"].encode()) and text["payload_digest"] == warc.digest(page.encode())
    about = next(r for r in got if r["refers_to"] == "<urn:1>" and r["record_type"] == "metadata")["content"]
    assert "title: A & B\r\n" in about and "outlink: /x\r\n" in about
    head, body = warc.record_bytes(text.asDict()).split(b"\r\n\r\n", 1)
    assert b"X-Source-Header: server: s\r\nX-Source-Header: server: t\r\n" in head
    assert f"WARC-Payload-Digest: {warc.digest(page.encode())}\r\n".encode() in head
    assert b"WARC-Refers-To: <urn:1>" in head and body == text["content"].encode() + b"\r\n\r\n"
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, None)], "page_id long, url string, html string")
    assert warc.derive(warc.page_responses(pages)).count() == 4


def test_sources_come_near_their_targets(spark, docs, nothing):
    r = random.Random(3)
    rows = [(i, "w " * int(r.paretovariate(1.2) * 20), r.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix(table).join(table.select("doc_id", "source"), "doc_id").toPandas()
    total, weights = plan["size"].sum(), {"a": 1, "b": 2, "c": 3, None: 1}
    sizes = {k: sum(len(t.split()) for _, t, s in rows if s == k) for k in weights}
    targets, free, left = {}, dict(weights), total
    while over := [k for k in free if left * free[k] / sum(free.values()) > 3 * sizes[k]]:
        for k in over:
            targets[k] = 3 * sizes[k]
        left = total - sum(targets.values())
        free = {k: w for k, w in weights.items() if k not in targets}
    targets |= {k: left * w / sum(free.values()) for k, w in free.items()}
    for k, target in targets.items():
        own = plan[plan["source"].isna() if k is None else plan["source"] == k]
        assert own["target"].iloc[0] == pytest.approx(target) and own["source_size"].iloc[0] == sizes[k]
        assert abs(own["taken"].sum() - target) <= own["size"].max() + 0.01 * target
    assert (plan["taken"] <= 3 * plan["size"]).all()
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(nothing).count() == 0
    taken = mixing.take(docs)
    assert taken.columns == docs.columns
    assert taken.agg(F.sum(mixing.word_count("text"))).first()[0] == mixing.mix(docs).agg(F.sum("taken")).first()[0]


def test_licenses_and_their_places(spark, nothing):
    rows = ["", None, "Released under the MIT-License; see\nmit license.", "GNU General Public License, version 3.", "a license to thrill",
            "SPDX-License-Identifier: Apache-2.0", "Licensed under CC BY-NC 4.0.", "emit licenses"]
    got = [r for r in licenses.scan(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (8, 2, 3, 6, "mit"), (6, 1, 1, 1, "gpl"), (4, 0, None, None, ""),
        (6, 0, None, None, ""), (7, 0, None, None, ""), (2, 0, None, None, "")]
    assert [r["labels"] for r in got] == ["", "", "mit", "gpl,gpl-3.0", "", "apache-2.0", "cc-by-nc-4.0", ""]
    assert licenses.scan(nothing).count() == 0


def test_every_way_to_write_a_license_name_is_found(spark):
    names = {"MIT licence": "mit", "Expat license": "mit", "Apache Software License 2.0": "apache-2.0",
             "released under the ASL 2.0": "apache-2.0", "GNU Lesser General Public License": "gpl,lgpl",
             "GNU Library General Public License": "gpl,lgpl", "CDDL license": "cddl",
             "Common Development and Distribution License": "cddl", "BSD 2-clause license": "bsd-2-clause",
             "2-clause BSD license": "bsd-2-clause", "Simplified BSD license": "bsd-2-clause", "FreeBSD license": "bsd-2-clause",
             "New BSD license": "bsd-3-clause", "Modified BSD license": "bsd-3-clause"}
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan(docs).collect()}
    assert {name: got[i] for i, name in enumerate(names)} == names


def test_encoding_in_chunks_is_the_librarys(texts, docs, nothing):
    import os
    library = sentencepieces._library(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sorted(library.encode(t or "") for _, t, _ in texts)
    encoded = sentencepieces.encode(docs, chunk_chars=1500).checkpoint()
    assert sorted(list(r["ids"]) for r in encoded.collect()) == want and encoded.where("not restored").count() == 0
    assert sorted(r["text"] for r in sentencepieces.decode(encoded).collect()) == sorted(t or "" for _, t, _ in texts)
    assert sentencepieces.encode(nothing).count() == 0


def test_word_scores_match_plain_counts_and_context_helps(spark, docs, texts, nothing):
    from math import log10
    from zlib import crc32
    held = lambda i: i is not None and crc32(str(i).encode()) % 7 == 2
    words = [(i, [*(t or "").encode().lower().split(), None]) for i, t, _ in texts]
    c = collections.Counter(w for i, own in words if not held(i) for w in own)
    n, v = sum(c.values()), len(c)
    want = sorted((len(own), sum(c[w] > 0 for w in own), n, round(sum(log10((c[w] + 1) / (n + v + 1)) for w in own), 6), held(i)) for i, own in words)
    got = lm_scores.score(docs).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6), r["held_out"]) for r in got) == want
    assert lm_scores.score(nothing).count() == 0


def test_network_learns_from_every_training_document(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "GROUP_DOCUMENTS", 1400)
    train, seen = lm_scores._trained, []

    def watched(model, lessons):
        seen.extend(lessons.collect())
        after = train(model, lessons)
        seen.append((after.rows() != model.rows()).any(1))
        return after

    monkeypatch.setattr(lm_scores, "_trained", watched)
    docs = spark.createDataFrame([(i, f"one two {i}") for i in range(2800)], "doc_id long, text string")
    training = lm_scores.score(docs).where("not held_out").count()
    *lessons, moved = seen
    assert sum(len(r["sizes"]) // 8 for r in lessons) == training > 2300
    assert moved[np.unique(np.concatenate([np.frombuffer(r["ids"], np.uint16) for r in lessons]))].all()


def test_scoring_a_large_group_takes_no_more_memory():
    import tracemalloc
    model, peaks, scores = attention.fresh(np.ones(100)), [], []
    for texts in (500, 2000):
        numbers = {"held_out": np.zeros(texts), "words": np.full(texts, 400), "place": np.arange(texts * 400) % 50,
                   "c": np.arange(50), "sizes": np.full(50, 2), "pieces": np.arange(100)}
        row = {"doc_id": list(range(texts)), **{k: numbers[k].astype(kind).tobytes() for k, kind in lm_scores._NUMBERS.items()}}
        tracemalloc.start()
        got = [b.to_pydict() for b in lm_scores._answers(row, model, lambda n: np.log10((n + 1) / 100), 1, 99)]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert [i for b in got for i in b["doc_id"]] == row["doc_id"]
        scores.append([x for b in got for x in b["score"]])
    assert peaks[1] < 1.5 * peaks[0]
    assert np.allclose(scores[1], scores[0][0], rtol=1e-5)


def test_a_pass_covers_all_blocks():
    ids = np.tile(np.arange(10, 50), 20_000)  # 800,000 tokens
    late = np.where(np.arange(len(ids)) % 40 == 0, 9000 + np.arange(len(ids)) // 40, ids)  # 20,000 ids, each seen once
    start = attention.fresh(np.bincount(late, minlength=attention.BASE ** 3))
    moved = (attention.fit(start, late, np.full(2000, 400)).rows() != start.rows()).any(1)
    assert moved[9000:29_000].all()


def test_attention_tells_order_and_reaches_far_back():
    r = np.random.default_rng(8)
    # Two chains take turns: each id follows from the one before the last, and all ids lie within the window.
    start, step = r.integers(0, 40, (8000, 2)), np.arange(50)
    ids = (10 + (start[:, None] + step[None, :, None]) % 40).reshape(-1)
    sizes = np.full(8000, 100)
    model = attention.train(ids, sizes, np.bincount(ids, minlength=100))
    assert model.token_scores(ids[:10_000], sizes[:100])[0].mean() > -2.5 > np.log(1 / 40)
    other = ids[:60].copy()
    other[0] = 10 + (other[0] + 5) % 40
    last = [model.token_scores(i, np.array([60]))[0][-1] for i in (ids[:60], other)]
    assert last[0] != last[1]


def test_attention_learns_from_context():
    r = np.random.default_rng(4)
    ids = np.tile(r.permutation(np.arange(10, 60)), 4000)  # each id tells the next one
    sizes = np.full(2000, 100)
    model = attention.train(ids, sizes, np.bincount(ids, minlength=100))
    tokens, ends = model.token_scores(ids[:1000], sizes[:10])
    assert len(tokens) == 1000 and len(ends) == 10 and tokens.mean() > -2.0 > np.log(1 / 50)
    # Scores do not depend on how texts are batched.
    assert np.allclose(model.token_scores(ids[100:200], sizes[:1])[0], tokens[100:200], atol=1e-4)
