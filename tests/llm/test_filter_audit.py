"""The audit of filter orders against a plain count for every order."""

import random
import re
from itertools import permutations

import numpy as np

from marketlens.llm import filter_audit


def failures(rows):
    """Which of the five filters each row fails, and its part."""
    first = {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc)
    out = {}
    for doc, text, source in rows:
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc,
        }
        out[doc] = (source or "", {k for k, bad in fails.items() if bad})
    return out


def brute_force(rows, labels):
    found, quality = failures(rows), {d: (q, t) for d, q, t in labels}
    out = {}
    for part in {p for p, _ in found.values()}:
        docs = {d: f for d, (p, f) in found.items() if p == part}
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order):
                fail = {d for d in docs if name in docs[d]}
                gone = left & fail
                left -= gone
                removed_in_all[name] += len(gone)
                lost = [sum(quality.get(d, (0, 0))[k] == 1 for d in gone) for k in (0, 1)]
                out[part, "".join(order), step + 1] = (len(left), len(gone), len(fail - gone), sum(docs[d] == {name} for d in docs), *lost)
        for key in [k for k in out if k[0] == part]:
            out[key] = (*out[key], removed_in_all[key[1][key[2] - 1]])
    return out


def test_every_order_matches_a_plain_count(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["word", "Loud", "x$", f"w{rng.randrange(999)}", f"v{k}"]) for k in range(rng.choice([0, 3, 49, 50, 80]))) for _ in range(40)]
    rows = [(7 * i, rng.choice([None, "", "  ", *texts]), rng.choice([None, "", "a", "b", "b", "b"])) for i in range(300)]
    labels = [(7 * i, rng.randrange(2), rng.randrange(2)) for i in range(0, 300, 2)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.audit_filters(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == brute_force(rows, labels)
    assert len(got) == 3 * 600


def test_odd_rows_and_no_rows(spark, documents, odd):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (4, None, 1)], "doc_id bigint, quality int, toxic int")
    for rows, total in ((odd, len(odd)), ([], 0)):
        lists = filter_audit.posting_lists(filter_audit.judge(documents(rows), labels), [*"ABCDE", "good", "toxic"])
        got = filter_audit.filter_orders(lists, [*"ABCDE"], ["good", "toxic"]).where("step = 5 and filter_order = 'ABCDE'").collect()
        assert sum(r["documents"] for r in lists.collect()) == total
        assert len(got) == (2 if rows else 0)


def test_merging_of_sorted_lists():
    rng = np.random.default_rng(0)
    for a_size, b_size, top in ((0, 5, 9), (5, 0, 9), (40, 3000, 5000), (3000, 40, 5000), (700, 700, 900)):
        a, b = (np.unique(rng.integers(0, top, n)) for n in (a_size, b_size))
        assert filter_audit.merged(a, b).tolist() == np.union1d(a, b).tolist()
        assert a[filter_audit.shared(a, b)].tolist() == np.intersect1d(a, b).tolist()
