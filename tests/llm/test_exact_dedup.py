"""Exact copies against a plain grouping, over several batches."""

import hashlib
import random
import re

from marketlens.llm import exact_dedup


def brute_force(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc)
    return {
        doc: (min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest())
        for text, docs in groups.items() for doc in docs
    }


def rows_of(result):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in result.collect()}


def made_up(size, seed=3):
    rng = random.Random(seed)
    texts = [None, "", " ", "\n\n", "é", *(" ".join(rng.choices(["a", "b", "c  d", "\t"], k=rng.randrange(1, 9))) for _ in range(60))]
    return [(doc, rng.choice(texts)) for doc in rng.sample(range(-size, 9 * size), size)]


def test_copies_over_several_batches_match_a_plain_grouping(documents):
    rows = made_up(400)
    got = exact_dedup.remove_copies([documents(rows[k::4]) for k in range(4)])
    assert rows_of(got) == brute_force(rows)


def test_the_query_over_a_stored_table(spark, documents, tmp_path):
    rows = made_up(300, 4)
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(exact_dedup.copy_groups(spark, str(tmp_path))) == brute_force(rows)


def test_only_texts_behind_found_digests_are_read_from_a_batch(documents):
    docs = documents([(i, f"text {i}") for i in range(1000)])
    wanted = exact_dedup.digests(docs.where("doc_id in (3, 700)").withColumn("text_sha256", exact_dedup.F.sha2("text", 256)))
    got = exact_dedup._texts(docs, wanted.select("text_sha256", "low"), "found").collect()
    assert {r["found"] for r in got} == {"text 3", "text 700"}
