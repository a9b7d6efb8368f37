"""Packing: whole token streams survive, and sequences are as full as they can be."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import packing
from marketlens.llm.tables import store


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["It's", "naïve", "漢字かな", "don't.", "3.14159", "\t", "\n\n", "é", "ΟΔΟΣ", " x", "$$$", "supercalifragilistic"]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200, 3000]))) for _ in range(120)]
    return [*enumerate(made), (1000, None), (1001, ""), (1002, "x" * 9000), (1003, made[0]), (1004, made[0])]


def test_sequences_hold_every_document_whole(documents, texts, tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    ids = {d: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts}
    packed = store(packing.pack(store(packing.token_pieces(documents(texts), tokenizer, with_ids=True), "pieces")), "packed")
    streams = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        part = streams[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert (r["piece"], r["start"]) == divmod(len(found[r["doc_id"]]), 4096)[:1] + (len(found[r["doc_id"]]),)
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        found[r["doc_id"]] += part
    assert found == ids
    assert sum(map(len, streams.values())) == sum(map(len, ids.values())) and max(map(len, streams.values())) <= 4096
    assert len(streams) == -(-sum(map(len, ids.values())) // 4096)


def best_fit(counts, room):
    """Sequences that best fit needs when pieces come longest first."""
    free, used = [], 0
    for n in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        at = bisect_left(free, n)
        used += at == len(free)
        insort(free, (free.pop(at) if at < len(free) else room) - n)
    return used


def test_fillings_are_full_and_complete():
    rng = random.Random(4)
    for room in (10, 100, 1000):
        counts = {n: rng.randrange(1, 60) for n in rng.sample(range(1, room + 1), room // 3)}
        used = defaultdict(int)
        plan = packing.fillings(counts, room)
        for times, filling in plan:
            assert sum(n * k for n, k in filling.items()) <= room
            for n, k in filling.items():
                used[n] += times * k
        assert dict(used) == counts
        assert sum(times for times, _ in plan) <= 1.03 * best_fit(counts, room)


def test_fullest_choice_matches_every_choice():
    rng = random.Random(5)
    for _ in range(200):
        room, counts = rng.randrange(1, 40), {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for n, k in counts.items():
            sums = {s + n * take for s in sums for take in range(k + 1)}
        chosen = packing.fullest(counts, room)
        assert all(take <= counts[n] for n, take in chosen.items())
        assert sum(n * take for n, take in chosen.items()) == max(s for s in sums if s <= room)


def test_odd_rows_and_no_rows(documents, odd, tokenizer):
    for rows in (odd, []):
        got = packing.pack(store(packing.token_pieces(documents(rows), tokenizer), "pieces")).collect()
        assert len({(r["sequence_id"], r["offset"]) for r in got}) == len(got) >= len(rows)
