"""Line dedup and license detection against short, slow versions of themselves."""

from __future__ import annotations

import collections
import random

import pytest

from eventboard.llm import licenses, line_dedup

BLANKS = " \t\n\v\f\r"


def plainly_cleaned(rows, min_sites):
    """Each row's text without lines of ``min_sites`` sites or more, but for the document with the smallest id."""
    sites, keeper = collections.defaultdict(set), {}
    for doc_id, text, site in rows:
        for line in filter(None, (part.strip(BLANKS) for part in (text or "").split("\n"))):
            if site is not None:
                sites[line].add(site)
            if doc_id is not None:
                keeper[line] = min(doc_id, keeper.get(line, doc_id))
    for doc_id, text, site in rows:
        parts = [] if text is None else text.split("\n")
        kept = [p for p in parts if len(sites.get(p.strip(BLANKS), ())) < min_sites or keeper.get(p.strip(BLANKS)) == doc_id]
        words = "\n".join(kept).split()
        yield doc_id, None if text is None else "\n".join(kept), site, len(parts) - len(kept), len(words)


@pytest.mark.parametrize("min_sites", [2, 5, 30])
def test_line_dedup_matches_counting_every_site(spark, min_sites):
    r = random.Random(min_sites)
    # Made-up lines: the lower its number, the more documents hold a line.
    lines = [f"line {i} é" for i in range(60)] + ["", "  ", "line 1 é \r", "\tline 2 é"]
    rows = [(r.choice([i, i, i, i // 2, None]), r.choice(["\n"] * 9 + ["\n\n"]).join(lines[int(64 * r.random() ** 2)] for _ in range(r.randrange(12))),
             r.choice([None, *[f"site {n}" for n in range(40)]])) for i in range(400)] + [(7, None, "site 1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = collections.Counter(map(tuple, line_dedup.clean(docs, min_sites=min_sites).collect()))
    want = collections.Counter(plainly_cleaned(rows, min_sites))
    assert got == want and any(row[3] for row in want)


def test_line_dedup_keeps_columns_named_like_its_own(spark):
    rows = [(i, f"shared line\nown{i}", f"s{i}", f"a{i}", f"b{i}", f"c{i}", "old") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string, id string, `lines` string, left_words string")
    got = {row["doc_id"]: row for row in line_dedup.clean(docs).collect()}
    assert all((got[i]["line"], got[i]["id"], got[i]["lines"]) == (f"a{i}", f"b{i}", f"c{i}") for i in range(6))
    assert got[0]["left_words"] == 3 and got[5]["left_words"] == 1


def test_license_detection_matches_trying_every_rule(spark):
    rules = licenses.build_rules()
    mentions = ["licensed under the mit license", "expat license", "apache license version 2 0", "asl 2 0", "gnu general public license v3",
                "gnu lesser general public license 2 1 or later", "gnu library general public license", "spdx license identifier mpl 2 0",
                "creative commons attribution 4 0", "cc by sa 3 0", "creativecommons org licenses by nc 4 0", "freebsd license",
                "common development and distribution license", "bsd", "mit", "license", "version 3", "some other words"]
    r = random.Random(3)
    seen = set()
    for _ in range(150):
        text = " ".join(r.choice(mentions) for _ in range(r.randrange(1, 9)))
        found = [(m.start(), m.end(), rule) for rule in rules for m in rule.pattern.finditer(text)]
        found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label))
        kept = []
        for start, end, rule in found:
            if not any(a <= start and end <= b for a, b, _ in kept):
                kept.append((start, end, rule))
        got = licenses.detect(text, rules)
        assert [(a, b, rule.label) for a, b, rule in got] == [(a, b, rule.label) for a, b, rule in sorted(kept, key=lambda d: d[:2])], text
        seen |= {rule.label for _, _, rule in got}
    assert len(seen) > 8


def test_licenses_of_repeated_rows_clashing_columns_and_an_empty_table(spark):
    schema = "doc_id long, text string, labels string, score string"
    rows = [(1, "MIT License", "x", "y"), (1, "MIT License", "x", "y"), (None, "", "x", "y")]
    got = licenses.scan(spark.createDataFrame(rows, schema)).collect()
    assert sorted(row["labels"] for row in got) == ["", "mit", "mit"]
    assert licenses.scan(spark.createDataFrame([], schema)).count() == 0
