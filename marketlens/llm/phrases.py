"""Phrases whose words keep company, found by counting short and long phrases together.

The corpus is scanned in shards, over and over. All words are counted from the
start. A longer phrase is counted from the moment when both phrases that it
holds, without its last word and without its first, have been seen often enough,
and for one full cycle of shards from there. Most long phrases are thus counted
beside the short ones, and only those whose parts turn out frequent late need
further scans.

Which phrases have been seen often enough is sent to the tasks as a bitmap of
bounded size. It never misses one. A phrase that it lets through by mistake is
counted for a full cycle like any other and falls below the threshold.

Words are compared without regard to the case of A-Z and phrases never reach
beyond a piece: text between the marks ``.,;:!?`` and line ends. Null text
counts as empty and a null language as ``und``. Repeated rows count each time.
Columns other than doc_id, text and lang are ignored; an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import KeyBits, store
from marketlens.llm.tokens import ASCII_LOWER, byte_class, hash_ngrams, hash_words, ranges, text_blocks, text_bytes, word_bounds

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = byte_class(b" \t" + PIECE_ENDS, inside=False)
LONGEST = 4
SHARDS = 2
"""Parts of the corpus that are scanned in turn."""
SLICES = 6
"""Slices of the corpus in which the texts of phrases are looked up, each twice as large as the one before."""
BLOCK_BYTES = 4 << 20
BYTES_PER_PHRASE = 500
"""About how much text there is for each phrase that occurs often."""
HELD_PHRASES = 3_000_000
"""Phrases that a task holds before it adds them up."""


def phrase_keys(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Keys of the ``n``-word phrases from each start; the last two bits hold n - 1."""
    return hash_ngrams(words, starts, n) & ~np.uint64(3) | np.uint64(n - 1)


class Placed:
    """The words of a block of texts: keys that differ by language, and the piece that each lies in."""

    def __init__(self, block: pa.RecordBatch):
        self.data, bounds = text_bytes(block.column("text"))
        self.starts, self.ends = word_bounds(self.data, bounds, WORD_BYTES)
        words = hash_words(block.column("text"), WORD_BYTES, ASCII_LOWER)
        self.langs = block.column("lang").dictionary_encode()
        salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.dictionary.to_pylist()], np.uint64)
        self.counts = np.diff(words.bounds)
        self.row = np.repeat(np.arange(block.num_rows), self.counts)
        self.keys = words.hashes + salts[self.langs.indices.to_numpy()][self.row] if len(self.row) else words.hashes
        self.piece = np.cumsum(byte_class(PIECE_ENDS)[self.data])[self.starts] + self.row

    def phrases(self, n: int) -> np.ndarray:
        """Words that begin a phrase of ``n`` words."""
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[: len(self.piece) - n + 1])


def _counted(words: Placed, seen: KeyBits | None, earlier: KeyBits | None, singles: bool) -> Iterator[np.ndarray]:
    """Keys of all phrases to count: both parts are in ``seen`` and not yet both in ``earlier``, one cycle ago."""
    one = phrase_keys(words.keys, np.arange(len(words.keys)), 1)
    if singles:
        yield one
    if seen is None:
        return
    now = seen.may_hold(one)
    before = earlier.may_hold(one) if earlier else np.zeros(len(one), bool)
    for n in range(2, LONGEST + 1):
        starts = words.phrases(n)
        starts = starts[now[starts] & now[starts + 1]]
        keys = phrase_keys(words.keys, starts, n)
        yield keys[~(before[starts] & before[starts + 1])]
        if n == LONGEST:
            return
        now, known = np.zeros(len(one), bool), before
        now[starts] = seen.may_hold(keys)
        before = np.zeros(len(one), bool)
        if earlier:
            both = known[starts] & known[starts + 1]
            before[starts[both]] = earlier.may_hold(keys[both])


def scan(shard: DataFrame, seen: KeyBits | None, earlier: KeyBits | None, singles: bool) -> DataFrame:
    """Partial counts (key, n) of the phrases that are counted in this visit of a shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added_up() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        for block in text_blocks(batches, limit=BLOCK_BYTES):
            for keys in _counted(Placed(block), seen, earlier, singles):
                held.append(keys)
                size += len(keys)
            if size > HELD_PHRASES:
                yield added_up()
                held, size = [], 0
        if size:
            yield added_up()

    return shard.mapInArrow(count, "key bigint, n bigint")


def _slices(docs: DataFrame, shares: list[float]) -> list[DataFrame]:
    """The documents in ranges of doc_id that end at these shares of them, so that a scan can skip other files."""
    doc = F.col("doc_id")
    cuts = docs.agg(F.percentile_approx(doc, shares)).first()[0]
    if not cuts:
        return [docs]
    between = [docs.where((doc > low) & (doc <= high)) for low, high in pairwise(cuts)]
    return [docs.where(doc.isNull() | (doc <= cuts[0])), *between, docs.where(doc > cuts[-1])]


def _totals(visits: list[DataFrame], least: int, bits: int) -> DataFrame:
    """Phrases (key, n) seen ``least`` times in these visits together.

    Such a phrase has its share in one visit at least. Others are left out before counts are brought together.
    """
    counts = reduce(DataFrame.union, visits)
    promising = KeyBits.of(counts.where(F.col("n") >= -(-least // len(visits))), "key", bits)
    return promising.screen(counts, "key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int, bits: int) -> DataFrame:
    """Keys and counts of all phrases of up to four words with ``least`` occurrences.

    ``bits`` is the size of the bitmaps. It stays the same through all scans, as a bit once set has to stay set.
    """
    shards = _slices(docs, [k / SHARDS for k in range(1, SHARDS)])
    cycle = len(shards)
    # Before each visit: a bitmap of the phrases seen often enough to be parts of longer ones, and how many they are.
    screens, sizes = [None], [0]
    visits, frequent = [], None
    while len(visits) < cycle or sizes[-1] != sizes[-1 - cycle]:
        visit = len(visits)
        earlier = screens[visit - cycle] if visit >= cycle else None
        counts = scan(shards[visit % cycle], screens[visit], earlier, singles=visit < cycle)
        visits.append(store(counts.groupBy("key").agg(F.sum("n").alias("n")), "phrase-counts"))
        # A phrase is counted in one cycle of visits. When the last of them is in, its total is whole, and never larger.
        found = _totals(visits[-cycle:], least, bits)
        frequent = store(found if frequent is None else frequent.union(found).groupBy("key").agg(F.max("n").alias("n")), "frequent")
        parts = frequent.where(F.col("key").bitwiseAND(3) < LONGEST - 1)
        sizes.append(parts.count())
        screens.append(KeyBits.of(parts, "key", bits))
    return frequent


SPELLED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("key", pa.int64()), ("words", pa.int64())])


def _texts(data: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between these places, as strings."""
    lengths = ends - firsts
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = pa.py_buffer(data[ranges(firsts, lengths)].tobytes())
    return pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(bounds.tobytes()), letters]).cast(pa.string())


def spell(docs: DataFrame, frequent: KeyBits, wanted: KeyBits) -> DataFrame:
    """The text of every ``wanted`` phrase (lang, phrase, key), once for each task that has it; and the numbers of words (lang, words).

    All parts of a wanted phrase must be in ``frequent``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            words = Placed(block)
            names, lang = words.langs.dictionary, words.langs.indices.to_numpy()
            total = np.bincount(lang, words.counts, len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.string()), pa.nulls(len(names), pa.int64()), pa.array(total)], schema=SPELLED)
            lowered = ASCII_LOWER[words.data]
            known = np.ones(len(words.keys) + 1, bool)
            for n in range(1, LONGEST + 1):
                starts = words.phrases(n)
                starts = starts[known[starts] & known[starts + 1]]
                keys = phrase_keys(words.keys, starts, n)
                hit = frequent.may_hold(keys)
                known = np.zeros(len(words.keys) + 1, bool)
                known[starts[hit]] = True
                hit &= wanted.may_hold(keys)
                new, at = np.unique(keys[hit], return_index=True)
                fresh = ~np.isin(new, done)
                first = starts[hit][at[fresh]]
                texts = _texts(lowered, words.starts[first], words.ends[first + n - 1])
                found = [names.take(pa.array(lang[words.row[first]])), texts, pa.array(new[fresh].view(np.int64)), pa.nulls(len(first), pa.int64())]
                yield pa.RecordBatch.from_arrays(found, schema=SPELLED)
                done = np.concatenate([done, new[fresh]])

    return docs.mapInArrow(write, "lang string, phrase string, key bigint, words bigint")


def spell_all(docs: DataFrame, frequent: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases with their text (lang, phrase, a), and each language's number of words (lang, n).

    A small slice of the documents has most of the phrases. Each further slice,
    twice as large, is asked only for those not found before, so that few are written twice.
    """
    known = KeyBits.of(frequent, "key", bits)
    wanted, left, found, totals = known, frequent, [], []
    for part in _slices(docs, [0.5**k for k in range(SLICES - 1, 0, -1)]):
        spelled = store(spell(part, known, wanted), "phrases")
        texts = spelled.where("phrase is not null").groupBy("key").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"))
        found.append(store(texts.join(left, "key"), "spelled"))
        totals.append(spelled.where("phrase is null").select("lang", "words"))
        left = store(left.join(found[-1], "key", "left_anti"), "not-spelled")
        wanted = KeyBits.of(left, "key", bits)
    counted = reduce(DataFrame.union, found).select("lang", F.regexp_replace("phrase", "[ \t]+", " ").alias("phrase"), F.col("n").alias("a"))
    return counted, reduce(DataFrame.union, totals).groupBy("lang").agg(F.sum("words").alias("n"))


def _words(phrase: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(phrase, first, count), " ")


def weakest_cut(counted: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut: l and r, how often its parts occur, and the score."""
    words = F.split("phrase", " ")
    cuts = (
        counted.where(F.size(words) > 1)
        .select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
        .select(
            "lang", "phrase", "a", "k", _words(words, F.lit(1), F.col("k")).alias("head"),
            _words(words, F.col("k") + 1, F.size(words) - F.col("k")).alias("tail"),
        )
    )
    heads = counted.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = counted.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return scored.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(counted: DataFrame, percent: int) -> DataFrame:
    """Phrases (lang, phrase) that lie in a longer one with at least ``percent`` of their occurrences."""
    words = F.split("phrase", " ")
    longer = counted.where(F.size(words) > 2).withColumn("words", words)
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = (
        longer.select("lang", "words", "a", F.explode(sizes).alias("size"))
        .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first"))
        .select("lang", _words(F.col("words"), F.col("first"), F.col("size")).alias("phrase"), F.col("a").alias("whole"))
        .groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    )
    wide = lambda c, by: F.col(c).cast("decimal(19,0)") * by
    return inner.join(counted, ["lang", "phrase"]).where(wide("whole", 100) >= wide("a", percent)).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words occur together rather than apart.

    A phrase scores a million times the share of its own occurrences in the mean
    occurrences of its two parts, at the cut where that is lowest. Phrases seen
    fewer than ``least`` times, and those that are mostly a part of a longer one, are left out.
    Returns lang, rank, phrase, a (occurrences), l and r (of the parts), n (words of the language) and score.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = KeyBits.size_for(size // BYTES_PER_PHRASE)
    counted, totals = spell_all(docs, frequent_phrases(docs, least, bits), bits)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        weakest_cut(counted).join(inside_longer(counted, percent), ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
