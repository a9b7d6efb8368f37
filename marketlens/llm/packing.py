"""Pack tokenised documents into as few training sequences of fixed length as possible.

Sequences are filled one after another: the longest piece left goes in, and a
subset-sum search over the lengths still available finds the pieces that fill
the rest most fully. All that this needs is how many pieces of each length
there are, a table no longer than a sequence, whatever the corpus. The same
filling is repeated while its pieces last. Pieces are then numbered within
their length, and the number tells each one its place.

Only documents longer than a sequence are cut. A null or empty text is the end
token alone. Every row is packed, also if its ``doc_id`` is null or repeats.
Other columns are ignored. A table without rows gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.tables import store
from marketlens.llm.tokens import ranges, text_blocks
from marketlens.operators.ranking import row_numbers

KNOWN_WORDS = 1_000_000
"""Words whose tokens a worker remembers before it starts anew."""


class WordTokens:
    """Token ids of whole columns of text.

    For tokenizers that drop white space and never join tokens across it: each
    different word is encoded once, and texts are put together from these parts.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """The numbers of ``words``, which may be new, in the table of known ones."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            made = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, made), np.int64, len(made))
            flat = np.fromiter((i for ids in made for i in ids), np.uint32, int(lengths.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, with ``end`` after each text, and where the texts begin (one entry more than texts)."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        number = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
        lengths = self.bounds[number + 1] - self.bounds[number]
        ids = self.ids[ranges(self.bounds[number], lengths)]
        per_text = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        ends = np.concatenate([[0], np.cumsum(lengths)])[per_text]
        return np.insert(ids, ends[1:], end), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordTokens:
    """One for all tasks of a worker, so that later tasks find words known."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenise every text, add the ``end`` token and cut it every ``length`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer's file. Returns doc_id, piece,
    start, length, ids_crc32 and, if wanted, the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            ids, bounds = _encoder(tokenizer).encode(batch.column("text"), end)
            pieces = -(-np.diff(bounds) // length)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            piece = ranges(np.zeros(len(pieces), np.int64), pieces)
            first = bounds[row] + piece * length
            last = np.minimum(first + length, bounds[row + 1])
            data = ids.astype("<u4").tobytes()
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * length), "length": pa.array(last - first),
                "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first, last, strict=True)], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which of the available lengths, and how many of each, fill ``room`` most fully.

    Bit n of a set says that some choice has the sum n. Longer pieces are tried
    first, and the search ends when the room can be filled to its end.
    """
    reached, steps, all_sums = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reached >> room:
            take = min(take, left)
            with_these = reached | reached << take * length & all_sums
            if with_these != reached:
                steps.append((length, take, reached))
                reached = with_these
            left, take = left - take, take * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, without in reversed(steps):
        if not without >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def fillings(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences until no piece is left: (how many sequences, pieces of each length in one)."""
    counts, out = dict(counts), []
    while counts:
        longest = max(counts)
        others = counts | {longest: counts[longest] - 1}
        filling = fullest({n: c for n, c in others.items() if c}, room - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in filling.items())
        out.append((times, filling))
        for n, k in filling.items():
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
    return out


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of the plan by length: length, first piece number, pieces in a sequence, first sequence, offset."""
    rows, used, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, take in sorted(filling.items(), reverse=True):
            rows.append((length, used.get(length, 0), take, sequence, offset))
            used[length] = used.get(length, 0) + times * take
            offset += length * take
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Add each piece's sequence_id and offset; ``pieces`` is a stored table with doc_id, piece and length."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # no more rows than a sequence has tokens
    places = _places(fillings(counts, length))
    keys, names = places[:, 0] << 48 | places[:, 1], pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = batch.column("length").to_numpy(), batch.column("number").to_numpy() - 1
            row = places[np.searchsorted(keys, size << 48 | number, side="right") - 1]
            nth, within = np.divmod(number - row[:, 1], row[:, 2])
            added = [pa.array(row[:, 3] + nth), pa.array(row[:, 4] + within * size)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *added], [*names, "sequence_id", "offset"])

    numbered = row_numbers(pieces, "number", [F.col("doc_id").asc(), F.col("piece").asc()], ["length"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(store(token_pieces(docs, tokenizer), "pieces"))
