"""Find secrets in text: fixed patterns, and character models for the rest.

Three patterns catch values assigned to telling names, access keys and long hex
strings. Other long tokens are judged by two first-order Markov models of their
characters, one trained on random strings and one on ordinary identifiers. A
token is a secret if the log-likelihood ratio of the models favours the random
one. All steps are DataFrame expressions.

Null and empty texts have no spans. Repeated rows are scanned each. Without
labelled samples of both kinds, no token is added. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
"""Tokens that the character models judge; plain numbers are none."""

KINDS = ("assign", "access", "hex", "random")
CODES = 128
TRAINING_DOCUMENTS = 5_000
"""About how many documents give ordinary identifiers for training; random strings come from all."""
LEAST_RATIO = 0.4
"""Mean log-likelihood ratio of a token's character pairs from which it counts as random. Random samples have 1."""


def _spans(text: Column, pattern: str, kind: str, gate: Column, value: int = 2, least: int = 0) -> Column:
    """Leftmost matches of a pattern as (start, rank, end, kind, value), in code points.

    A match and the text since the one before it are read together, so the sums
    of their lengths are the offsets. That reads a text slowly, so ``gate`` tells
    first which texts can have a match. Matches whose value is shorter than ``least`` are dropped.
    """
    scan = F.lit(rf"\G((?s:.*?))({pattern})")
    parts = F.arrays_zip(
        *(F.regexp_extract_all(text, scan, F.lit(group)).alias(name) for group, name in ((1, "gap"), (2, "hit"), (value, "value")))
    )
    struct = "struct<start:int,rank:int,end:int,kind:string,value:string>"

    def add(found: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + F.length(part["gap"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(part["hit"])).alias("end"),
            F.lit(kind).alias("kind"), part["value"].alias("value"),
        )
        return F.concat(found, F.array(span.cast(struct)))

    none = F.array().cast(f"array<{struct}>")
    found = F.filter(F.aggregate(parts, none, add), lambda span: F.length(span["value"]) >= least)
    return F.when(gate, found).otherwise(none)


def _has_name() -> Column:
    """Whether a text has a name that an assignment may start with."""
    lower = F.lower("text")
    return reduce(Column.__or__, (lower.contains(name) for name in ("password", "passwd", "secret", "token", "apikey", "api_key")))


def _has_key() -> Column:
    return F.col("text").contains("AKIA")


def _has_hex() -> Column:
    return F.col("text").rlike(HEX)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text and the spans of the three patterns (columns assign, access, hex)."""
    text = F.col("text")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        _spans(text, ASSIGNMENT, "assign", _has_name(), value=4, least=6).alias("assign"),
        _spans(text, ACCESS_KEY, "access", _has_key()).alias("access"),
        _spans(text, HEX, "hex", _has_hex()).alias("hex"),
    )


def identifiers(words: DataFrame) -> DataFrame:
    """Names as programs and files have them (token), put together from the words of each row of ``words``.

    Neighbouring words are joined by underscores and by capitals; others get a
    date, a time, a counter or a version, drawn by a hash of the word.
    """
    word, following, draw = F.col("pair.word"), F.col("pair.following"), F.abs(F.xxhash64("pair"))
    number = lambda digits, shift: F.lpad((F.shiftright(draw, shift) % 10**digits).cast("string"), digits, "0")
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (draw % 10_000).cast("int")), "yyyyMMdd")
    made = F.array(
        word, F.concat_ws("_", word, following), F.concat(word, F.initcap(following), F.initcap(word)),
        F.concat_ws("_", word, day), F.concat_ws("_", word, day, number(6, 7), number(3, 9)), F.concat_ws("-", word, day, F.concat(F.lit("v"), number(1, 3))),
        F.concat(F.upper(F.substring(word, 1, 4)), number(13, 5)), F.concat_ws("_", F.upper(word), F.upper(following), number(2, 11)),
    )
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("following"))
    return words.where(F.size("words") > 1).select(F.explode(pairs).alias("pair")).where(following.isNotNull()).select(F.explode(made).alias("token"))


def labelled_samples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training tokens: access keys and hex strings (random), and identifiers from the words of about ``documents`` texts (not)."""
    value = F.regexp_extract_all("text", F.lit(f"{ACCESS_KEY}|{HEX}"), F.lit(0))
    random = docs.where(_has_key() | _has_hex()).select(F.explode(value).alias("token"), F.lit(True).alias("random"))
    total = max(1, docs.count())
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(math.ceil(1e6 * min(1.0, documents / total)))
    words = docs.where(draw).select(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{2,15}(?![A-Za-z0-9+/_=-])"), F.lit(0)).alias("words"))
    return random.union(identifiers(words).select("token", F.lit(False)))


def character_ratios(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio, random against ordinary, of every pair of ASCII characters.

    ``samples`` has columns token and random. Every pair starts with a count of
    one half. Ratios are scaled so that the random samples have a mean of 1,
    however many samples there are.
    """
    codes = samples.where(F.length("token") > 1).select("random", F.transform(F.split("token", ""), F.ascii).alias("codes"))
    count = F.size("codes") - 1
    pairs = codes.select("random", F.explode(F.arrays_zip(F.slice("codes", 1, count).alias("c0"), F.slice("codes", 2, count).alias("c1"))).alias("pair"))
    counts = {True: {}, False: {}}
    for row in pairs.select("random", "pair.c0", "pair.c1").where(f"c0 < {CODES} and c1 < {CODES}").groupBy("random", "c0", "c1").count().collect():
        counts[row["random"]][row["c0"], row["c1"]] = row["count"]
    if not counts[True] or not counts[False]:
        return None
    logs = {}
    for kind, seen in counts.items():
        starts = [sum(n for (a, _), n in seen.items() if a == code) for code in range(CODES)]
        logs[kind] = [math.log((seen.get((a, b), 0) + 0.5) / (starts[a] + 32)) for a in range(CODES) for b in range(CODES)]
    ratios = [r - o for r, o in zip(logs[True], logs[False], strict=True)]
    mean = sum(n * ratios[a * CODES + b] for (a, b), n in counts[True].items()) / sum(counts[True].values())
    return [ratio / mean for ratio in ratios] if mean > 0 else None


def find_secrets(docs: DataFrame, ratios: list[float] | None, least: float = LEAST_RATIO) -> DataFrame:
    """Spans of all kinds (start, rank, end, kind, value) per document, by start.

    Tokens judged by the models are added where no pattern found anything.
    Returns doc_id, assign, access, hex, base (those three together) and spans.
    """
    found = pattern_spans(docs).withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    if ratios is None:
        return found.drop("text").withColumn("spans", F.col("base"))
    table = F.array(*map(F.lit, ratios))

    def is_random(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), F.ascii)
        start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("last"))
        ratio = F.aggregate(
            codes, start,
            lambda state, code: F.struct(
                (state["total"] + F.when(state["last"] > 0, F.get(table, state["last"] * CODES + code)).otherwise(0.0)).alias("total"), code.alias("last")
            ),
            lambda state: state["total"],
        )
        return ratio >= least * (F.length(token) - 1)

    def is_new(span: Column) -> Column:
        taken = F.exists("base", lambda base: (base["start"] < span["end"]) & (span["start"] < base["end"]))
        return F.array_contains("random", span["value"]) & ~taken

    judged = found.withColumn("random", F.filter(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)), is_random))
    added = F.filter(_spans(F.col("text"), TOKEN, "random", F.size("random") > 0), is_new)
    return judged.withColumn("spans", F.array_sort(F.concat("base", added))).drop("text", "random")


def _joined(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan(spark, sf_dir: str) -> DataFrame:
    """Secrets in every document, by patterns and by character models trained on the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, character_ratios(labelled_samples(docs)))
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"), _joined("spans").alias("spans"),
    )
