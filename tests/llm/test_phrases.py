"""Phrases against a plain count of everything."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from marketlens.llm import phrases


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = set()
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(p in {q[i:j] for i, j in combinations(range(len(q) + 1), 2)} and len(q) > len(p) and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top]):
            out.add((lang, rank + 1, p.decode(), -a, left, right, totals[lang], -score))
    return out


def corpus(seed, size):
    rng = random.Random(seed)
    words = ["of", "the", "New", "york", "é", "ÉCOLE", "a b", *(f"w{k}" for k in range(30))]
    fixed = ["new york of the", "w1 w2 w3", "the école", "w4 w5 w6 w7 w8"]
    rows = []
    for i in range(size):
        text = "".join(rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((i, rng.choice([text, text, text, None]), rng.choice(["en", "en", "en", "de", None])))
    return rows


def test_phrases_match_a_plain_count(spark):
    for least, top, size in ((30, 2000, 500), (3, 50, 120)):
        rows = corpus(size, size)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
        got = {tuple(r) for r in phrases.collocations(docs, least, top=top).collect()}
        assert got == brute_force(rows, least, top)
        assert len(got) > 20


def test_odd_rows_and_no_rows(documents, odd):
    got = phrases.collocations(documents(odd), least=2).collect()
    assert [(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"]) for r in got] == [("und", "word word word word", 29_997, 30_000, 29_998, 30_007)]
    assert phrases.collocations(documents([])).collect() == []
