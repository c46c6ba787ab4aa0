"""Spelling variants: words of a corpus that differ by one code point, led back to the usual form.

Neighbours are found by a scan of sorted words.  A word is compared with the
words after it by a banded edit matrix, whose rows are kept for every prefix
length: the next word starts from the row where its common prefix with the one
before ends.  Where a prefix already needs more than one edit, the whole range
of words that begin with it is skipped.

One list of all words would not fit a task.  Words of about one length are
therefore dealt into lists that agree outside a window of positions: the one
edit of a pair lies in one of two halves of the word, and the other half is
equal.  A list that is still too long is dealt out again by halves of its
window, so no task ever holds more than a bounded list.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm.tables import written

#: Words of a list that one task compares; longer lists are dealt out again.
LIST_WORDS = 4096
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BEYOND = "\U0010ffff"
_ROWS = "word string, n long, near string, near_n long, size int, from int, to int"


def word_rows(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word``, a row for every run of ``min_length`` or more Latin letters (A-Z lower-cased) in the texts."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", _UPPER, _UPPER.lower()).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct ``word`` of at least ``min_length`` code points and its number of rows ``n``, at least ``min_count``."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def neighbours(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places i < j of all pairs of the sorted, distinct ``words`` that are one edit apart."""
    shared = [0] * len(words)
    for j in range(1, len(words)):
        shared[j] = common_prefix(words[j - 1], words[j])
    rows = [(1, 0, 1)] * (max(map(len, words), default=0) + 2)
    for i, word in enumerate(words):
        size, padded = len(word), word + "\0\0"
        # Rows hold the matrix at one place left of the diagonal, on it and right of it.
        for depth in range(size + 1):
            rows[depth] = (1, 0, 1)
        j = i + 1
        while j < len(words):
            other, depth = words[j], shared[j]
            left, on, right = rows[depth]
            end = min(len(other), size + 1)
            while depth < end:
                letter = other[depth]
                left = min(on + 1, left + (letter != padded[depth - 1])) if depth else 1
                on = min(on + (letter != padded[depth]), right + 1, left + 1)
                right = min(right + (letter != padded[depth + 1]), on + 1) if depth + 1 < size else 2
                depth += 1
                rows[depth] = (left, on, right)
                if left > 1 and on > 1 and right > 1:
                    break
            if left > 1 and on > 1 and right > 1 or depth < len(other):
                j = bisect_left(words, other[:depth] + _BEYOND, j + 1)
                continue
            if abs(gap := size - len(other)) <= 1 and (on, right, left)[gap] == 1:
                yield i, j
            j += 1


def common_prefix(a: str, b: str) -> int:
    """Number of leading code points that are equal."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(k for k in range(n) if a[k] != b[k])


def _dealt(rows: DataFrame) -> DataFrame:
    """Each list's rows together and sorted: words of ``size`` or one more that agree before ``from`` and after ``to``."""
    same = F.concat(F.substring("word", F.lit(1), F.col("from")), F.right("word", F.col("size") - F.col("to")))
    keys = ["size", "from", "to", "same"]
    return rows.withColumn("same", same).repartition(*keys).sortWithinPartitions(*keys, "word")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each list in both directions; the words of a list that is too long come back without a partner."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64()),
                        ("size", pa.int32()), ("from", pa.int32()), ("to", pa.int32())])
    out, key, words, counts, over = [], None, [], [], False

    def flush() -> None:
        if over:
            out.extend((w, n, None, None, *key[:3]) for w, n in zip(words, counts))
        elif len(words) > 1:
            size, start, end, _ = key
            for i, j in neighbours(words):
                a, b = words[i], words[j]
                # A pair belongs to the one window that holds its first difference.
                at = min(common_prefix(a, b), size - 1)
                if min(len(a), len(b)) == size and start <= at < end:
                    out.append((a, counts[i], b, counts[j], size, start, end))
                    out.append((b, counts[j], a, counts[i], size, start, end))
        words.clear()
        counts.clear()

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema.names)

    for batch in batches:
        for word, n, *own in zip(*(batch[c].to_pylist() for c in ("word", "n", "size", "from", "to", "same"))):
            if own != key:
                if key:
                    flush()
                key, over = own, False
            elif len(words) >= LIST_WORDS and key[2] - key[1] > 1:
                over = True
                flush()
            words.append(word)
            counts.append(n)
        yield batch_of(out)
        out.clear()
    if key:
        flush()
    yield batch_of(out)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair ``word``, ``near`` (with ``near_n``) of words that differ by one code point, once."""
    length, half = F.char_length("word"), F.floor(F.col("size") / 2).cast("int")
    rows = (vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
            .select("*", F.inline(F.array(F.struct(F.lit(0).alias("from"), half.alias("to")), F.struct(half.alias("from"), F.col("size").alias("to")))))
            .where(F.col("from") < F.col("to")))
    pairs = None
    while True:
        found = written(_dealt(rows).select("word", "n", "size", "from", "to", "same").mapInArrow(_compare, _ROWS))
        own = found.where("near is not null").select("word", "near", "near_n")
        pairs = own if pairs is None else pairs.unionByName(own)
        left = found.where("near is null")
        if left.isEmpty():
            return pairs
        middle = F.floor((F.col("from") + F.col("to")) / 2).cast("int")
        rows = left.select("word", "n", "size", F.inline(F.array(
            F.struct(F.col("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("to")))))


def variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of ``vocabulary`` (``word``, each once, and its count ``n``) with the form that it is probably a variant of.

    ``n_near``: words one inserted, deleted or replaced code point away; ``form``:
    the most frequent of them (equal counts: the first in code-point order) if
    it is at least ``ratio`` times as frequent as the word, else null; ``form_n``:
    its count; ``root``: where following forms ends, the word itself without one.
    """
    vocabulary = written(vocabulary.select("word", "n"))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    words = written(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    # Counts grow by the ratio at every step, so chains are short; each round doubles what a pointer spans.
    roots = written(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
