"""Language-model scores: how probable each document's words are, under counts and under a self-attention model.

Word counts cover every training document.  Documents are dealt into groups;
a group asks for the counts of its distinct words and gets them back by one
join, so no task and no broadcast ever holds the corpus vocabulary.  Subword
ids come from a SentencePiece model file, each distinct word encoded once per
group.

The attention network learns from every training document too.  Each group
deals its texts over a few rounds.  In a round every group goes on from the
shared weights over its own texts, then the weights are averaged.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventboard.llm import attention
from eventboard.llm import words as W
from eventboard.session import checkpointed

#: Documents in a group, on average.
GROUP_DOCUMENTS = 3000
#: Learning rate of each round of training.
RATES = (0.01, 0.01, 0.01, 0.005)
#: Words scored at a time, but for longer texts.
_SCORED_WORDS = 100_000
#: Number columns of encoded groups: held out or not and words per text, each word's place among the distinct ones;
#: corpus count and number of subwords per distinct word, and those subwords.
_NUMBERS = {"held_out": np.bool_, "words": np.int64, "place": np.int32, "c": np.int64, "sizes": np.int32, "pieces": np.uint16}


def _encoder(path: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _group_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words of a group's texts (hash and spelling), each word's place among them, words per text."""
    batch = pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array([], pa.string()), *texts.chunks])], ["text"])
    hashes, letters, starts, sizes = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    lengths, read = [np.zeros(0, np.int64)], 0
    for rows, data, offsets in W.text_blocks(batch):
        first, last, doc = W.word_spans(data, offsets)
        hashes.append(W.span_hashes(data, first, last, lower=True))
        starts.append(first + read)
        lengths.append(last - first)
        sizes.append(np.bincount(doc, minlength=len(rows)))
        letters.append(data)
        read += len(data)
    unique, where, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    start, length = np.concatenate(starts)[where], np.concatenate(lengths)[where]
    ends = np.cumsum(length)
    spelled = np.concatenate([np.zeros(0, np.uint8), *letters])[
        np.repeat(start - (ends - length), length) + np.arange(int(length.sum()))]
    spelled = spelled + 32 * ((spelled >= 65) & (spelled <= 90)).astype(np.uint8)
    spelling = pa.Array.from_buffers(pa.string(), len(unique), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(spelled)])
    return unique, spelling, place, np.concatenate(sizes)


def _pieces(encoder, spelled: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of words, end to end, and how many each has."""
    ids = encoder.encode(spelled.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum())), sizes


def _text_ids(pieces: np.ndarray, sizes: np.ndarray, place: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of whole texts from those of their distinct words."""
    start, size = (np.cumsum(sizes) - sizes)[place], sizes[place]
    ends = np.cumsum(size)
    ids = pieces[np.repeat(start - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)]
    ends = np.append(0, ends)[np.append(0, np.cumsum(words))]
    return ids, np.diff(ends)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, converted one at a time since each holds a whole group."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _numbers(row: dict) -> dict[str, np.ndarray]:
    """The number columns of a row that ``_encoded`` made."""
    return {name: np.frombuffer(row[name], kind) for name, kind in _NUMBERS.items()}


def _encoded(docs: DataFrame, path: str) -> DataFrame:
    """One row per group: its texts as places in a list of distinct words, and each word's corpus count and subword ids.

    ``own`` is how many training words no group with a smaller number has, so that they add up to the vocabulary.
    """

    def ask(table: pa.Table) -> pa.Table:
        unique, _, place, sizes = _group_words(table["text"])
        counts = np.bincount(place[np.repeat(~table["held_out"].to_numpy(), sizes)], minlength=len(unique))
        return pa.table({"group": pa.array(np.full(len(unique), table["group"][0].as_py())),
                         "word": pa.array(unique.view(np.int64)), "n": pa.array(counts)})

    def encode(table: pa.Table, known: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        _, spelled, place, words = _group_words(table["text"])
        order = np.argsort(known["word"].to_numpy().view(np.uint64))
        pieces, sizes = _pieces(_encoder(path), spelled)
        numbers = {"held_out": table["held_out"].to_numpy(), "words": words, "place": place,
                   "c": known["c"].to_numpy()[order], "sizes": sizes, "pieces": pieces}
        return pa.table({"doc_id": pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64())),
                         "own": pa.array([int(np.count_nonzero(known["own"].to_numpy()))]),
                         **{k: pa.array([numbers[k].astype(kind).tobytes()], pa.binary()) for k, kind in _NUMBERS.items()}})

    same_word = Window.partitionBy("word")
    known = docs.groupBy("group").applyInArrow(ask, "group long, word long, n long").select(
        "group", "word", F.sum("n").over(same_word).alias("c"), F.min("group").over(same_word).alias("least")).select(
        "group", "word", "c", ((F.col("c") > 0) & (F.col("group") == F.col("least"))).alias("own"))
    return docs.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(
        encode, "doc_id array<long>, own long, " + ", ".join(f"{name} binary" for name in _NUMBERS))


def _lessons(encoded: DataFrame) -> DataFrame:
    """Subword ids of all training texts by group and round: ``ids`` (two bytes each) end to end, ``sizes`` (eight) per text."""

    def dealt(turn: int) -> DataFrame:
        def deal(batches):
            for row in _rows(batches):
                n = _numbers(row)
                training = ~n["held_out"]
                mine = training & ((np.cumsum(training) - 1) % len(RATES) == turn)
                ids, sizes = _text_ids(n["pieces"], n["sizes"], n["place"][np.repeat(mine, n["words"])], n["words"][mine])
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary()), pa.array([sizes.tobytes()], pa.binary())],
                                                 ["ids", "sizes"])

        return encoded.select(*_NUMBERS).mapInArrow(deal, "ids binary, sizes binary").select(F.lit(turn).alias("round"), "ids", "sizes")

    return functools.reduce(DataFrame.union, map(dealt, range(len(RATES))))


def _trained(model: attention.Model, lessons: DataFrame) -> attention.Model:
    """``model`` after all rounds of ``lessons``.

    An embedding is averaged by how often each group saw its id, other weights by the groups' tokens.
    """
    names = [f"w{i}" for i in range(attention.WIDTH)]
    for turn, rate in enumerate(RATES):

        def learn(batches, model=model, rate=rate):
            total, seen = 0, 0
            for batch in batches:
                for ids, sizes in zip(batch["ids"].to_pylist(), batch["sizes"].to_pylist()):
                    ids, sizes = np.frombuffer(ids, np.uint16).astype(np.int64), np.frombuffer(sizes, np.int64)
                    rows = attention.fit(model, ids, sizes, rate).rows()
                    weight = attention.row_uses(ids, sizes, len(rows))
                    total, seen = total + rows * weight[:, None], seen + weight
            used = np.flatnonzero(seen)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(seen[used]), *(pa.array(c) for c in total[used].T)], ["row", "seen", *names])

        sums = lessons.where(F.col("round") == turn).select("ids", "sizes").mapInArrow(
            learn, f"row long, seen double, {', '.join(f'{n} double' for n in names)}").groupBy("row").agg(
            *(F.sum(n).alias(n) for n in ["seen", *names])).toArrow()  # one row per subword at most, and the other weights
        rows = model.rows()
        rows[sums["row"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names]) / sums["seen"].to_numpy()[:, None]
        model = model.with_rows(rows)
    return model


def _answers(row: dict, model: attention.Model, log: Callable, of_end: int, train_tokens: int) -> Iterator[pa.RecordBatch]:
    """Scores of a group's texts, in parts of about ``_SCORED_WORDS`` words, so that a large group takes no more memory.

    ``log`` gives the log10 probability of a word by its count, ``of_end`` is the end token's count.
    """
    # A word is drawn from the counts or spelled by the network, one as likely as the other.
    either = lambda counted, network: np.logaddexp(counted * np.log(10), network) / np.log(10) - np.log10(2)
    n = _numbers(row)
    starts = np.cumsum(n["words"]) - n["words"]
    cuts = np.append(np.flatnonzero(np.diff(starts // _SCORED_WORDS, prepend=-1)), len(starts))
    for a, b in zip(cuts[:-1], cuts[1:]):
        words = n["words"][a:b]
        place = n["place"][starts[a]:starts[a] + words.sum()]
        text = np.repeat(np.arange(len(words)), words)
        ids, lengths = _text_ids(n["pieces"], n["sizes"], place, words)
        tokens, ends = model.token_scores(ids, lengths)
        size, c = n["sizes"][place], n["c"][place]
        counted = log(c)
        spelled = np.add.reduceat(tokens, np.cumsum(size) - size) if len(ids) else tokens
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(row["doc_id"][a:b], pa.int64()), "held_out": pa.array(n["held_out"][a:b]), "n_tokens": pa.array(words + 1),
            "n_known": pa.array(np.bincount(text, c > 0, len(words)).astype(np.int64) + (of_end > 0)),
            "train_tokens": pa.array(np.full(len(words), train_tokens)),
            "base_score": pa.array(np.bincount(text, counted, len(words)) + log(of_end)),
            "score": pa.array(np.bincount(text, either(counted, spelled), len(words)) + either(log(of_end), ends))})


def score(docs: DataFrame, tokenizer: str | None = None, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Scores of every document, one row per input row.

    Words are lower-cased (A-Z) runs without ASCII white space, and every text
    has one end token more.  Documents whose ``crc32(doc_id)`` leaves ``held_fold``
    modulo ``folds`` are held out of all learning; those without an id are not.

    ``base_score`` is the log10 probability by add-one word counts.  ``score`` is that
    of the full model, which takes each word from the counts or spells it with the
    attention network, with even odds.  Both learn from every training document.
    ``tokenizer`` is a SentencePiece model of up to 32,768 ids, by default
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n_docs = docs.count()
    groups = -(-max(n_docs, 1) // GROUP_DOCUMENTS)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    dealt = docs.select("doc_id", "text", held.alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group")).repartition("group")

    encoded = checkpointed(_encoded(dealt, path))

    def count_pieces(batches):
        seen, tokens, texts, own = np.zeros(attention.BASE ** 3, np.int64), 0, 0, 0
        for row in _rows(batches):
            n = _numbers(row)
            counts = np.bincount(n["place"][np.repeat(~n["held_out"], n["words"])], minlength=len(n["sizes"]))
            seen += np.bincount(n["pieces"], np.repeat(counts, n["sizes"]), len(seen)).astype(np.int64)
            tokens, texts, own = tokens + counts.sum(), texts + np.count_nonzero(~n["held_out"]), own + row["own"]
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, [-1, -2, -3])), pa.array(np.append(seen[ids], [tokens, texts, own]))],
                                         ["id", "n"])

    # One row per subword at most, and three totals.
    seen = {r["id"]: r["n"] for r in encoded.select("own", *_NUMBERS).mapInArrow(count_pieces, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).collect()}
    tokens, of_end, own = (seen.pop(i, 0) for i in (-1, -2, -3))
    train_tokens, distinct = tokens + of_end, own + (of_end > 0)
    rates = np.zeros(attention.BASE ** 3)
    rates[list(seen)] = list(seen.values())
    rates[attention.END] += of_end
    model = _trained(attention.fresh(rates), _lessons(encoded))

    def answer(batches):
        log = lambda n: np.log10((n + 1) / (train_tokens + distinct + 1))
        for row in _rows(batches):
            yield from _answers(row, model, log, of_end, train_tokens)

    return encoded.select("doc_id", *_NUMBERS).mapInArrow(
        answer, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
