"""License scans: ordered signature rules over the words of a text.

A text is lower-cased and cut into words, so line breaks, punctuation and
mark-up do not matter.  Documents holding none of the keywords are done after
one vectorised look-up.  For the others each rule with a keyword of its own in
the text is matched; a detection that lies inside one of higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventboard.llm import words as W

#: Phrases that always count, whatever the rules say, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keywords (each way to write the name holds one), name as it reads after cutting into words, known versions.
_FAMILIES = [
    ("mit", "mit expat", r"(?:mit|expat)", ()),
    ("apache", "apache asl", r"(?:apache(?: software)?|asl)", ("1.0", "1.1", "2.0")),
    ("gpl", "general", r"(?:gnu )?general public", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser library", r"(?:gnu )?(?:lesser|library) general public", ("2.0", "2.1", "3.0")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("agpl", "affero", r"(?:gnu )?affero general public", ("1.0", "3.0")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("1.0", "3.0")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", r"mozilla public", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public", ("1.0", "2.0")),
    ("cddl", "cddl distribution", r"(?:common development and distribution|cddl)", ("1.0", "1.1")),
    ("eupl", "european", r"european union public", ("1.1", "1.2")),
    ("osl", "open", r"open software", ("2.1", "3.0")),
    ("afl", "academic", r"academic free", ("2.1", "3.0")),
    ("artistic", "artistic", r"artistic", ("1.0", "2.0")),
    ("bsl", "boost", r"boost software", ("1.0",)),
    ("bsd-2-clause", "bsd freebsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", ()),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", ()),
    ("bsd", "bsd", r"bsd", ()),
    ("isc", "isc", r"isc", ()),
    ("zlib", "zlib", r"zlib(?: libpng)?", ()),
    ("python", "python", r"python software foundation", ("2.0",)),
    ("php", "php", r"php", ("3.0", "3.01")),
    ("odbl", "database", r"open database", ("1.0",)),
    ("ofl", "font", r"(?:sil )?open font", ("1.0", "1.1")),
    ("unlicense", "unlicense", r"unlicense", ()),
    ("wtfpl", "wtfpl", r"wtfpl", ("2.0",)),
]
_CREATIVE_COMMONS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
_CC_WORDS = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative|ative works|atives|s)", "nc": "non ?commercial"}
# Sentences that only the license texts themselves hold.
_TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
]
_GRANT = r"(?:licen[cs]ed|released|distributed|published|available|provided|use|covered)(?: \w+)? (?:under|by)(?: the)?(?: terms of)?(?: the)? "


@dataclass(frozen=True)
class Rule:
    """One signature: where ``pattern`` matches, ``label`` holds with this confidence.  Lower priority numbers win.

    Every text that ``pattern`` matches holds one of ``keywords``.
    """

    priority: int
    label: str
    keywords: frozenset[str]
    pattern: re.Pattern
    confidence: float


def build_rules() -> list[Rule]:
    """Every rule in order of priority: license texts, identifiers, versioned grants, plain grants, titles."""
    out = []

    def add(priority, label, keywords, pattern, confidence):
        out.append(Rule(priority, label, frozenset(keywords.split()), re.compile(rf"(?<!\S)(?:{pattern})(?!\S)"), confidence))

    for label, keyword, text in _TEXTS:
        add(0, label, keyword, text, 1.0)
    for label, keywords, name, versions in _FAMILIES:
        title = rf"{name}(?: public)?(?: licen[cs]e)?"
        for v in versions:
            number = v.replace(".", " ")
            # "version 3" stands for 3.0
            spoken = rf"(?:version |v ?)?(?:{number}|v{number}{'|v?' + v[0] if v.endswith('.0') else ''})(?: only| or later)?"
            add(1, f"{label}-{v}", "spdx", rf"spdx licen[cs]e identifier {label} {number}(?: only| or later)?", 1.0)
            add(2, f"{label}-{v}", keywords, rf"{_GRANT}{title} {spoken}", 0.95)
            add(4, f"{label}-{v}", keywords, rf"{name} licen[cs]e {spoken}", 0.85)
        add(1, label, "spdx", rf"spdx licen[cs]e identifier {label.replace('-', ' ')}", 1.0)
        add(3, label, keywords, rf"{_GRANT}{title}", 0.9)
        add(5, label, keywords, rf"{name} licen[cs]e", 0.7)
    for kind in _CREATIVE_COMMONS:
        label = "cc-" + kind.replace(" ", "-")
        words = " ".join(_CC_WORDS[k] for k in kind.split())
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = v.replace(".", " ")
            add(1, f"{label}-{v}", "creativecommons", rf"creativecommons org licenses {kind} {number}", 1.0)
            add(2, f"{label}-{v}", "cc", rf"(?:{_GRANT})?(?:a )?cc {kind} {number}", 0.95)
            add(2, f"{label}-{v}", "creative", rf"creative commons {words}(?: \w+)?(?: licen[cs]e)? {number}", 0.95)
        add(4, label, "cc", rf"{_GRANT}(?:a )?cc {kind}", 0.85)
        add(4, label, "creative", rf"creative commons {words}", 0.85)
    return sorted(out, key=lambda r: r.priority)


def detect(text: str, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections in a text of lower-case words joined by blanks, without those inside a stronger one."""
    present, found = set(text.split(" ")), []
    for rule in rules:
        if not rule.keywords.isdisjoint(present):
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    found.sort(key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label))
    kept: list[tuple[int, int, Rule]] = []
    # Kept detections that lie in no other one: both their starts and their ends rise.
    starts, ends = [], []
    for start, end, rule in found:
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, rule))
        inside = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
    return sorted(kept, key=lambda d: d[:2])


def scan(docs: DataFrame) -> DataFrame:
    """Licenses named in each document's whole text, one row per input row.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of
    ``PHRASES`` (word numbers from 0, null without any), ``base_labels``
    their labels, ``labels`` these and the rules' labels, ``score`` the
    surest detection's confidence.  A null text has no words and no labels.
    """
    rules = build_rules()
    keywords = np.array([W.hash_of(k) for k in sorted({k for r in rules for k in r.keywords})], np.uint64)
    phrases = [(np.array([W.hash_of(w) for w in p.split()], np.uint64), label) for p, label in PHRASES.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                n = len(rows)
                starts, ends, doc = W.word_spans(data, offsets, W.LETTERS)
                hashes = W.span_hashes(data, starts, ends, lower=True)
                first_of = np.searchsorted(doc, np.arange(n + 1))
                places: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                for phrase, label in phrases:
                    size = max(len(hashes) - len(phrase) + 1, 0)
                    hit = np.ones(size, bool)
                    for k, word in enumerate(phrase):
                        hit &= hashes[k:k + size] == word
                    for i in np.flatnonzero(hit):
                        if doc[i] == doc[i + len(phrase) - 1]:
                            places[doc[i]].append(int(i - first_of[doc[i]]))
                            base[doc[i]].add(label)
                labels, scores = [set(b) for b in base], [1.0 if b else 0.0 for b in base]
                for d in np.unique(doc[np.isin(hashes, keywords)]):
                    own = range(first_of[d], first_of[d + 1])
                    text = b" ".join(data[starts[i]:ends[i]].tobytes() for i in own).lower().decode("utf-8", "replace")
                    for _, _, rule in detect(text, rules):
                        labels[d].add(rule.label)
                        scores[d] = max(scores[d], rule.confidence)
                joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array(np.diff(first_of)), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    joined(base), joined(labels), pa.array(scores, pa.float64())],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")
