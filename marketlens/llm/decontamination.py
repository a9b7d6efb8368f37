"""Find benchmark passages in training documents, edited or paraphrased ones too.

Documents and items are aligned word by word (Smith-Waterman), which tolerates
changed, missing and added words. Only places that can reach the wanted score
are aligned, and no such place is left out: an alignment's unchanged words lie
in at most one run more than it has edits, so it keeps at least as many word
pairs of the item as its score less one. Each item is looked for by its rarest
pairs, as many as it takes for two of them to be among those kept.

Words are runs of letters and digits, whatever marks, dashes or quotes stand
between them; case is ignored. In scripts without spaces every character is a
word. A passage must score a few words at least. Items that are shorter than
that must be found whole; those of one or two words, and null or empty texts,
match nothing. Repeated rows are reported each. Columns other than ``doc_id``,
``item_id`` and ``text`` are ignored. Without documents or items there are no leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tokens

LETTERS_AND_DIGITS = tokens.byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
FEWEST_WORDS = 3
"""Shortest item that is looked for."""
BLOCK_CHARS = 8 << 20
"""Characters of benchmark text that are sent to the executors at once; a larger benchmark takes several passes."""
PAIRS_AT_ONCE = 4 << 20
"""Places of rare word pairs that are compared at once; a single document may have more."""


_OTHER_MARKS = r"[\x{80}-\x{10FFFF}&&[^\p{L}\p{M}\p{N}]]+"
_SPACELESS = (
    r"([\x{E00}-\x{3FFFF}&&[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]])"
)
"""Thai, Lao, Burmese, Khmer, kana and Chinese characters."""


def _plain(text: str) -> Column:
    """Lower-case text with spaces for marks beyond ASCII, and around characters that are words of their own."""
    lower = F.lower(text)
    spaced = F.regexp_replace(F.regexp_replace(lower, _OTHER_MARKS, " "), _SPACELESS, " $1 ")
    return F.when(F.octet_length(lower) > F.length(lower), spaced).otherwise(lower)


def _words(column: pa.Array) -> tokens.Words:
    return tokens.hash_words(column, LETTERS_AND_DIGITS)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and where it ends in the passage.

    A common word counts 1; a changed, missing or added one costs 1.
    """
    row, steps = np.zeros(len(passage) + 1, np.int64), np.arange(len(passage) + 1)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        row[1:] = np.maximum(new, 0)
        row = np.maximum.accumulate(row + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


class Items(NamedTuple):
    """Benchmark items and the pairs of neighbouring words in them."""

    ids: pa.Array
    words: tokens.Words
    needed: np.ndarray
    """Lowest score of each item that counts: ``n`` words at least, or all of a shorter item."""
    reach: np.ndarray
    """Most words that a passage with that score spans."""
    pairs: np.ndarray
    """Hashes of all distinct pairs, sorted."""
    item_of: np.ndarray
    pair_of: np.ndarray
    """Item and pair number of every place in the items where a pair starts."""
    members: np.ndarray
    """Sorted keys (item, pair) of the pairs in each item."""

    @classmethod
    def of(cls, table: pa.Table, n: int, least: float) -> Items:
        table = table.combine_chunks()
        ids, texts = (pa.concat_arrays(table.column(c).chunks) if table.num_rows else pa.array([], table.schema.field(c).type) for c in ("item_id", "text"))
        words = _words(texts)
        lengths = np.diff(words.bounds)
        needed = np.maximum(np.ceil(least * lengths - 1e-9).astype(np.int64), np.clip(lengths, FEWEST_WORDS, n))
        starts, counts = tokens.ngram_starts(words.bounds, 2)
        counts = np.where(lengths >= needed, counts, 0)
        starts = tokens.ranges(words.bounds[:-1], counts)
        pairs, pair_of = np.unique(tokens.hash_ngrams(words.hashes, starts, 2), return_inverse=True)
        item_of = np.repeat(np.arange(len(counts)), counts)
        return cls(ids, words, needed, 2 * lengths - needed, pairs, item_of, pair_of, np.unique(item_of * len(pairs) + pair_of))

    def rarest(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items by pair, and each pair's bounds in them, for the rarest pairs of each item.

        A passage that counts has two of them, whatever the frequencies are.
        """
        order = np.lexsort((frequency[self.pair_of], self.item_of))
        counts = np.bincount(self.item_of, minlength=len(self.needed))
        place = tokens.ranges(np.zeros(len(counts), np.int64), counts)
        chosen = order[place < np.repeat(counts - (self.needed - 1) + 2, counts)]
        keys = np.unique(self.pair_of[chosen] * len(self.needed) + self.item_of[chosen])
        pair, item = np.divmod(keys, len(self.needed))
        return item, np.searchsorted(pair, np.arange(len(self.pairs) + 1))


class Passages(NamedTuple):
    """Stretches of a batch of texts that may hold an item: text, item, first word and end."""

    text: np.ndarray
    item: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _passages(items: Items, at: np.ndarray, pair: np.ndarray, text: np.ndarray, listed: np.ndarray, bounds: np.ndarray) -> Passages:
    """Passages around the word pairs numbered ``pair`` that start at the words ``at`` of the texts ``text``."""
    counts = bounds[pair + 1] - bounds[pair]
    item, place = listed[tokens.ranges(bounds[pair], counts)], np.repeat(np.arange(len(at)), counts)
    order = np.argsort(item, kind="stable")
    item, place = item[order], place[order]
    same = (item[1:] == item[:-1]) & (text[place[1:]] == text[place[:-1]])
    gap = np.diff(at[place])
    near = np.zeros(len(item) + 1, bool)
    near[1:-1] = same & (gap <= items.reach[item[1:]])
    kept = near[1:] | near[:-1]
    item, place = item[kept], place[kept]
    apart = (item[1:] != item[:-1]) | (text[place[1:]] != text[place[:-1]]) | (np.diff(at[place]) > 2 * items.reach[item[1:]])
    cut = np.flatnonzero(apart) + 1
    first, last = (np.append(0, cut), np.append(cut, len(item)) - 1) if len(item) else (cut, cut)
    item, owner = item[first], text[place[first]]
    low = np.maximum(np.searchsorted(at, at[place[first]] - items.reach[item]), np.searchsorted(text, owner))
    high = np.minimum(np.searchsorted(at, at[place[last]] + items.reach[item], side="right"), np.searchsorted(text, owner, side="right"))
    which, inside = np.repeat(np.arange(len(item)), high - low), tokens.ranges(low, high - low)
    keys = item[which] * len(items.pairs) + pair[inside]
    found = items.members[np.minimum(np.searchsorted(items.members, keys), len(items.members) - 1)] == keys
    which, inside = which[found], inside[found]
    ends = np.searchsorted(which, np.arange(len(item) + 1))
    enough = np.flatnonzero(np.diff(ends) >= items.needed[item] - 1)
    return Passages(owner[enough], item[enough], at[inside[ends[enough]]], at[inside[ends[enough + 1] - 1]] + 2)


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 5, least: float = 0.5) -> DataFrame:
    """Benchmark passages in documents.

    Returns a row for every passage of a document whose best alignment with an
    item scores ``least`` of the item's words and ``n`` words or more (all words
    of a shorter item): doc_id, item_id, score (1 for a whole, unchanged item), first_word and
    last_word of the passage in the document.
    """
    if n < FEWEST_WORDS:
        raise ValueError(f"n must be {FEWEST_WORDS} or more")
    doc_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    texts = benchmark.where("text is not null").select("item_id", _plain("text").alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    plain = docs.select("doc_id", _plain("text").alias("text"))

    def leaks_of(block: int) -> DataFrame:
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(Items.of(part.toArrow(), n, least))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, rare = shared.value, None
            if not len(items.pairs):
                return
            screen = np.zeros(1 << 22, bool)
            screen[items.pairs & np.uint64(len(screen) - 1)] = True
            for batch in tokens.text_blocks(batches):
                words = _words(batch.column("text"))
                at, counts = tokens.ngram_starts(words.bounds, 2)
                pairs = tokens.hash_ngrams(words.hashes, at, 2)
                hit = np.flatnonzero(screen[pairs & np.uint64(len(screen) - 1)])
                pair = np.minimum(np.searchsorted(items.pairs, pairs[hit]), len(items.pairs) - 1)
                known = items.pairs[pair] == pairs[hit]
                hit, pair = hit[known], pair[known]
                at, text = at[hit], np.repeat(np.arange(len(counts)), counts)[hit]
                if rare is None:
                    rare = items.rarest(np.bincount(pair, minlength=len(items.pairs)))
                total = np.append(0, np.cumsum(np.diff(rare[1])[pair]))
                ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
                rows, found, values, known_scores = [], [], [], {}
                doc = 0
                while doc < batch.num_rows:
                    until = max(doc + 1, int(np.searchsorted(total[ends], total[ends[doc]] + PAIRS_AT_ONCE, side="right")) - 1)
                    part = slice(ends[doc], ends[until])
                    for owner, item, first, end in zip(*_passages(items, at[part], pair[part], text[part], *rare), strict=True):
                        passage = words.hashes[first:end]
                        key = (item, passage.tobytes())
                        if key not in known_scores:
                            wanted = items.words.hashes[items.words.bounds[item] : items.words.bounds[item + 1]]
                            best, stop = align(wanted, passage)
                            begin = stop - align(wanted[::-1], passage[:stop][::-1])[1] if best >= items.needed[item] else 0
                            known_scores[key] = best, best / len(wanted), begin, stop - 1
                        best, score, begin, last = known_scores[key]
                        if best >= items.needed[item]:
                            offset = first - words.bounds[owner]
                            rows.append(owner)
                            found.append(item)
                            values.append((score, offset + begin, offset + last))
                    doc = until
                scores, begins, lasts = zip(*values, strict=True) if values else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())), items.ids.take(pa.array(found, pa.int64())),
                        pa.array(scores, pa.float64()), pa.array(begins, pa.int64()), pa.array(lasts, pa.int64()),
                    ],
                    names=["doc_id", "item_id", "score", "first_word", "last_word"],
                )

        return plain.mapInArrow(search, f"doc_id {doc_type}, item_id {item_type}, score double, first_word bigint, last_word bigint")

    return reduce(DataFrame.unionByName, map(leaks_of, range(blocks)))


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains, wholly or edited."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
