"""SentencePiece encoding and decoding of whole texts, with giant documents split over tasks.

The pieces of a text form the one path through its characters on which every
piece is stable next to the piece before it: encoding the two together gives
them back.  Finding it is a scan with max-plus algebra, where an allowed step
weighs 0 and any other minus infinity, and the state is the last piece.  A
long text is therefore cut into chunks wherever it pleases.  Each chunk yields
a transfer matrix from the states possible at its left edge to those at its
right edge; the matrices combine associatively into the true state at each
edge, and every chunk then reads its own pieces backwards from there.

No piece runs on past the start of the next word, so states are in doubt only
in the words that an edge cuts.  The whole words between are encoded in bulk.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm import words as W
from eventboard.session import checkpointed

SPACE = "▁"
SCHEMA = "doc_id long, ids array<int>, restored boolean"
_MEMORY = 1_000_000


def _library(path: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The vocabulary of a SentencePiece BPE model file, and which pieces may follow each other."""

    def __init__(self, path: str) -> None:
        self.model = model = _library(path)
        kinds = range(model.get_piece_size())
        self.bytes = [0] * 256
        self.ids: dict[str, int] = {}
        for i in kinds:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.follows = functools.lru_cache(_MEMORY)(self._follows)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: (self.rank.get(parts[i] + parts[i + 1], np.inf), i))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _follows(self, left: str | None, right: str) -> bool:
        return self.merge((left or "") + right) == ([left, right] if left else [right])

    def scan(self, text: str, sources: list[tuple[int, str | None]], stop: int, until: int) -> dict[int, dict]:
        """Every state that the sources lead to: position -> piece ending there -> (sources, piece before).

        A source is a position and the piece that ends there, None for a word's
        start.  The sources that reach a state are the bits of a number.  Only
        pieces that start before ``stop`` and end by ``until`` are followed.
        """
        reached: dict[int, dict] = {}
        for i, (at, piece) in enumerate(sources):
            reached.setdefault(at, {})[piece] = (1 << i, None)
        for start in range(min(at for at, _ in sources), stop):
            for length in range(1, min(self.longest, until - start) + 1) if start in reached else ():
                piece = text[start:start + length]
                if length > 1 and piece not in self.rank:
                    continue
                for before, (who, _) in reached[start].items():
                    if self.follows(before, piece):
                        known = reached.setdefault(start + length, {}).get(piece, (0, None))[0]
                        reached[start + length][piece] = (known | who, before)
        return reached

    @staticmethod
    def path(reached: dict[int, dict], end: int, piece: str | None) -> list[str]:
        """Pieces that lead from a source to this state, the source's own piece left out."""
        out = []
        while piece is not None and end - len(piece) in reached:
            out.append(piece)
            end, piece = end - len(piece), reached[end][piece][1]
        return out[::-1]

    def number(self, pieces: list[str]) -> Iterator[int]:
        """Ids of pieces; a character outside the vocabulary becomes its bytes."""
        for piece in pieces:
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self.bytes[b] for b in piece.encode("utf-8", "replace"))


    def edge_states(self, text: str, edge: int) -> list[tuple[int, str]]:
        """Pieces that start before ``edge`` and end at or after it."""
        return [(end, text[start:end]) for end in range(edge, min(edge + self.longest, len(text) + 1))
                for start in range(max(end - self.longest, 0), edge)
                if text[start:end] in self.rank or end - start == 1]


def _word_starts(text: str, a: int, b: int) -> tuple[int, int] | None:
    """First and last position in ``[a, b)`` where a word starts: a blank after another character, or the text's start."""
    starts = [m for m in (a if a == 0 else None, *(
        i for i in range(max(a, 1), b) if text[i] == SPACE != text[i - 1])) if m is not None] if b > a else []
    return (starts[0], starts[-1]) if starts else None


class Chunk:
    """One chunk ``[a, b)`` of a text with ``longest`` characters of its surroundings."""

    def __init__(self, pieces: Pieces, text: str, a: int, b: int, last: bool) -> None:
        self.pieces, self.text, self.a, self.b = pieces, text, a, b
        self.until = b if last else min(b + pieces.longest - 1, len(text))
        self.words = _word_starts(text, a, b)
        self.entries = pieces.edge_states(text, a) if a else [(0, None)]

    def _exits(self, reached: dict[int, dict]) -> dict[tuple[int, str], int]:
        return {(end - self.b, piece): who for end in range(self.b, self.until + 1)
                for piece, (who, _) in reached.get(end, {}).items() if piece is not None and end - len(piece) < self.b}

    def transfer(self) -> list[tuple[int, str | None, int, str]]:
        """The allowed steps from a state at the left edge to one at the right edge (distance past the edge, piece)."""
        name = lambda i: (self.entries[i][0] - self.a, self.entries[i][1])
        if self.words:
            first, last = self.words
            head = self.pieces.scan(self.text, self.entries, first, first) if first or self.a else {0: {None: (1, None)}}
            open_ = 0
            for who, _ in head.get(first, {}).values():
                open_ |= who
            exits = dict.fromkeys(self._exits(self.pieces.scan(self.text, [(last, None)], self.b, self.until)), open_)
        else:
            exits = self._exits(self.pieces.scan(self.text, self.entries, self.b, self.until))
        return [(*name(i), *right) for right, who in exits.items() for i in range(len(self.entries)) if who >> i & 1]

    def ids(self, entry: tuple[int, str | None], leave: tuple[int, str]) -> list[int]:
        """Ids of the pieces that start in the chunk, read backwards from its right state."""
        source, pieces = (entry[0] + self.a, entry[1]), self.pieces
        end = leave[0] + self.b
        if not self.words:
            return list(pieces.number(pieces.path(pieces.scan(self.text, [source], self.b, self.until), end, leave[1])))
        first, last = self.words
        head = pieces.scan(self.text, [source], first, first)
        out = [] if source[0] == first else list(pieces.number(pieces.path(head, first, next(iter(head[first])))))
        if last > first:
            out += pieces.model.encode(self.text[first + 1:last])
        return out + list(pieces.number(pieces.path(pieces.scan(self.text, [(last, None)], self.b, self.until), end, leave[1])))


def resolve(steps: list[list[tuple]]) -> list[tuple]:
    """The one chain of states through all chunks' transfer matrices, one ``(left..., right...)`` per chunk.

    Products from the left tell which states the text's start leads to, products
    from the right which of them lead to its end.
    """
    reached, ahead = {(0, None)}, []
    for matrix in steps:
        matrix = [s for s in matrix if s[:2] in reached]
        reached = {s[2:] for s in matrix}
        ahead.append(matrix)
    wanted, chain = {s for s in reached if s[0] == 0}, []
    for matrix in reversed(ahead):
        step = next(s for s in matrix if s[2:] in wanted)
        wanted = {step[:2]}
        chain.append(step)
    return chain[::-1]


def encode(docs: DataFrame, model: str | None = None, chunk_chars: int = 50_000) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` of every document, one row per input row.

    ``ids`` are those of the SentencePiece library for the whole text, none for a
    null or empty one.  ``restored`` tells whether decoding them gives the text
    back.  Texts of more than ``chunk_chars`` characters are encoded by several
    tasks.  ``model`` is a BPE model file with byte fallback whose pieces hold no
    blank after another character, by default ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``.
    """
    path = _model_path(model)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(path)
        for batch in batches:
            for rows, _, _ in W.text_blocks(batch):
                texts = [t or "" for t in rows["text"].to_pylist()]
                ids = library.encode(texts, num_threads=1)
                restored = [a == b for a, b in zip(library.decode(ids), texts)] if ids else []
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())],
                                                 ["doc_id", "ids", "restored"])

    size = F.coalesce(F.length("text"), F.lit(0))
    short = docs.select("doc_id", "text").where(size <= chunk_chars).mapInArrow(whole, SCHEMA)
    long = docs.select("doc_id", "text").where(size > chunk_chars)
    return short.unionByName(_encode_long(long, path, chunk_chars))


def _encode_long(docs: DataFrame, path: str, chunk_chars: int) -> DataFrame:
    """``encode`` for texts that are worth several tasks."""
    reach = 64
    texts = checkpointed(docs.withColumn("row", F.monotonically_increasing_id()))
    padded = F.concat(F.lit(" "), "text")
    start = F.greatest(F.col("at") * chunk_chars - reach, F.lit(0))
    chunks = (texts.select("row", "text", F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / chunk_chars).cast("int"))).alias("at"))
              .select("row", "at", (F.col("at") == F.floor(F.length("text") / chunk_chars)).alias("last"),
                      (F.col("at") * chunk_chars - start).cast("int").alias("a"),
                      F.substring(padded, (start + 1).cast("int"), F.lit(chunk_chars + 2 * reach)).alias("part")))
    # Texts with few chunks give few rows, but each is much work.
    chunks = checkpointed(chunks.repartition("row", "at"))

    def each(batches, work):
        pieces = Pieces(path)
        for batch in batches:
            for r in batch.to_pylist():
                text = r["part"].replace(" ", SPACE)
                b = len(text) if r["last"] else r["a"] + chunk_chars
                yield r, work(Chunk(pieces, text, r["a"], b, r["last"]), r)

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("steps", pa.string())])
        for r, steps in each(batches, lambda chunk, _: chunk.transfer()):
            yield pa.RecordBatch.from_pylist([{"row": r["row"], "at": r["at"], "steps": json.dumps(steps)}], schema)

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        steps = resolve([[tuple(s) for s in json.loads(m)] for m in group["steps"]])
        return pd.DataFrame({"row": group["row"], "at": group["at"], "step": [json.dumps(s) for s in steps]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("at", pa.int32()), ("ids", pa.list_(pa.int32()))])
        own = lambda chunk, r: chunk.ids((s := json.loads(r["step"]))[:2], s[2:])
        for r, ids in each(batches, own):
            yield pa.RecordBatch.from_pylist([{"row": r["row"], "at": r["at"], "ids": ids}], schema)

    edges = chunks.mapInArrow(transfer, "row long, at int, steps string").groupBy("row").applyInPandas(
        chain, "row long, at int, step string")
    parts = chunks.join(edges, ["row", "at"]).mapInArrow(read, "row long, at int, ids array<int>")
    joined = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("parts")).select(
        "row", F.flatten("parts.ids").alias("ids"))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(path)
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [r["doc_id"], r["ids"], pa.array([library.decode(r["ids"][0].as_py()) == r["text"][0].as_py()])],
                    ["doc_id", "ids", "restored"])

    return texts.join(joined, "row").select("doc_id", "text", "ids").mapInArrow(restore, SCHEMA)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give a null text."""
    path = _model_path(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(path)
        for batch in batches:
            texts = [None if ids is None else library.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
