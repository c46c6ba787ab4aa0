"""Secret scans with DataFrame functions only.

Three patterns name the plain cases: values assigned to a password-like name,
access keys, and long hexadecimal runs.  Secrets that no pattern names are
found by two character Markov models, one of random strings and one of
ordinary identifiers: a long token is a secret when its log-likelihood ratio
favours the random one.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventboard.session import checkpointed

#: Kind, pattern, group whose length counts, least length; in the order in which kinds are listed.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
#: Tokens that the Markov models judge.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_CODES = 128


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches: array of struct(start, rank, end, kind, value).

    The pieces between matches and the matches themselves add up to the text,
    so running lengths give the positions.
    """
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pairs = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    walked = F.aggregate(
        F.filter(pairs, lambda p: p["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), _none().alias("found")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["between"]) + F.length(p["whole"])).alias("at"),
            F.when(F.length(p["value"]) >= least, F.array_append(acc["found"], F.struct(
                (acc["at"] + F.length(p["between"])).alias("start"), F.lit(rank).alias("rank"),
                (acc["at"] + F.length(p["between"]) + F.length(p["whole"])).alias("end"),
                F.lit(kind).alias("kind"), p["value"].alias("value")))).otherwise(acc["found"]).alias("found")))
    return walked["found"]


def base_spans(text: Column) -> Column:
    """Every pattern's spans, ordered by start and then kind.  Plain searches spare most texts the patterns."""
    lowered = F.lower(text)
    named = reduce(lambda a, b: a | b, [F.contains(lowered, F.lit(name)) for name in _NAMES])
    # A run of the least length is all that counts, so the pattern for hexadecimal runs can ask for it at once.
    hexadecimal = rf"(?<![0-9a-f])[0-9a-f]{{{PATTERNS[2][3]},}}"
    gates = [named, F.contains(text, F.lit("AKIA")), text.rlike(hexadecimal)]
    found = [F.when(gate, _spans(text, kind, i, hexadecimal if kind == "hex" else pattern, group, least)).otherwise(_none())
             for i, (gate, (kind, pattern, group, least)) in enumerate(zip(gates, PATTERNS))]
    return F.array_sort(F.concat(*found))


def sample_tokens(docs: DataFrame, max_documents: int = 10_000) -> DataFrame:
    """Labelled samples from a corpus: values that a pattern found (``secret`` true) and other long words (false).

    About ``max_documents`` documents are read at most, chosen by the hash of their id.
    """
    share = max_documents / max(docs.count(), max_documents)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    read = checkpointed(chosen.select("text", base_spans(F.col("text"))["value"].alias("secrets")))
    secret = read.select(F.explode("secrets").alias("token"), F.lit(True).alias("secret"))
    plain = read.where(F.size("secrets") == 0).select(
        F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_]{12,}"), F.lit(0))).alias("token"), F.lit(False).alias("secret"))
    return secret.unionByName(plain)


def train(samples: DataFrame) -> str:
    """Log-likelihood ratios of character pairs, secret over ordinary, from labelled samples.

    ``samples`` holds ``token`` and ``secret``.  The result lists one number for
    each pair of ASCII characters, comma-joined; pairs never seen are smoothed,
    so even without samples every ratio is defined.
    """
    pair = (samples.where("token is not null and secret is not null")
            .select("secret", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))),
                lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair"))
            .where("length(pair) = 2 and not pair rlike '[^\\\\x00-\\\\x7F]'")
            .groupBy(F.ascii("pair").alias("a"), F.ascii(F.substring("pair", 2, 1)).alias("b"))
            .agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("plain")))
    counts = {(r["a"], r["b"]): (r["random"], r["plain"]) for r in pair.collect()}  # at most 128 * 128 rows
    alphabet = 65
    totals = [[sum(counts.get((a, b), (0, 0))[k] for b in range(_CODES)) for a in range(_CODES)] for k in (0, 1)]

    def ratio(a: int, b: int) -> float:
        random, plain = counts.get((a, b), (0, 0))
        # Random strings use every character alike; the pseudo-counts say so until samples say otherwise.
        return (log((random + 2) / (totals[0][a] + 2 * alphabet)) - log((plain + 0.1) / (totals[1][a] + 0.1 * alphabet)))

    return ",".join(f"{ratio(a, b):.4f}" for a in range(_CODES) for b in range(_CODES))


def log_ratio(token: Column, model: str) -> Column:
    """Mean log-likelihood ratio per character pair of an ASCII token."""
    table = F.split(F.lit(model), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), F.ascii)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.length(token)), lambda a, b: F.get(table, a * _CODES + b))
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, ratio: acc + F.coalesce(ratio, F.lit(0.0)))
    return total / (F.length(token) - 1)


def scan(docs: DataFrame, model: str, least_ratio: float = 0.5) -> DataFrame:
    """Secrets in each document's whole text, one row per input row.

    Returns ``doc_id``, the number of spans of each pattern, ``base_spans``
    and ``spans`` as arrays of ``kind:start:end`` (code points, end exclusive,
    by start).  ``spans`` adds tokens found by the models that touch no pattern's
    span.  A null or empty text has none.
    """
    tokens = F.when(F.col("text").rlike(TOKEN), _spans(F.col("text"), "random", len(PATTERNS), TOKEN, 0, 20))
    found = docs.select("doc_id", F.coalesce(base_spans(F.col("text")), _none()).alias("base"),
                        F.coalesce(tokens, _none()).alias("tokens"))
    more = F.filter("tokens", lambda t: (log_ratio(t["value"], model) > least_ratio) & ~F.exists(
        "base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return (found.withColumn("all", F.array_sort(F.concat("base", more)))
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
                    written("base").alias("base_spans"), written("all").alias("spans")))
