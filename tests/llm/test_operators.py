"""Each corpus operator against a brute-force version on small invented texts, and on odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import decontamination, exact_dedup, graph, licenses, mixing, ngram_join, pii, quality, repeats, secrets, sharding


def sentence(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with copies, edited copies and shared passages."""
    rng, texts = random.Random(5), []
    shared = sentence(rng, 12)
    for _ in range(25):
        words = sentence(rng, rng.randrange(1, 90))
        texts.append(words)
        texts.append(words[:])
        edited = words[:]
        edited[rng.randrange(len(words))] = "changed"
        texts.append(edited)
        texts.append(sentence(rng, 20) + shared + sentence(rng, 5))
    return [(i, " ".join(w)) for i, w in enumerate(texts)]


def test_repeated_passages_match_brute_force(documents, corpus):
    window = 8
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in repeats.remove_repeated_passages(documents(corpus), window).collect()}
    words = {i: t.split() for i, t in corpus}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i] == (len(w), len(gone), kept if gone else None)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_match_brute_force(documents, corpus, n, percent):
    sets = {i: {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} for i, t in corpus for w in [t.split()]}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    count = Counter(x for link in links for x in link)
    got = ngram_join.similar_documents(documents(corpus), n, percent).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), parent[i], count[i]) for i in sets}


def test_edited_copies_of_long_texts_are_found(documents):
    """Long invented texts: edited copies, and unlike texts that share a passage."""
    rng, texts = random.Random(3), []
    passage = sentence(rng, 120, 3000)
    for size in (150, 700, 700, 1500, 3000) * 3:
        words = sentence(rng, size, 3000)
        texts += [words, sentence(rng, size, 3000) + passage]
        for share in (0.02, 0.05, 0.1):
            at, gone = rng.randrange(size), int(size * share)
            texts.append(words[:at] + sentence(rng, rng.choice([0, gone]), 3000) + words[at + gone :])
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(texts)}
    links = {(a, b) for a in sets for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    got = ngram_join.similar_documents(documents([(i, " ".join(w)) for i, w in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: sum((i, j) in links for j in sets) for i in sets}


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {tuple(r) for r in graph.components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_copies_are_found_across_batches(documents):
    first, second = [(3, "a  b"), (4, "c"), (5, "a b")], [(1, "a\tb"), (2, "c"), (6, "d"), (7, "d")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.remove_copies([documents(first), documents(second)]).collect()}
    assert got == {1: (1, 3, True), 3: (1, 3, False), 5: (1, 3, False), 2: (2, 2, True), 4: (2, 2, False), 6: (6, 2, True), 7: (6, 2, False)}


def test_fuse_filter_misses_nothing():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 30_000, dtype=np.uint64)
    made = exact_dedup.FuseFilter.build(keys[:20_000])
    assert made.contains(keys[:20_000]).all()
    assert made.contains(keys[20_000:]).mean() < 0.01


def test_edited_benchmark_items_are_found(spark, documents):
    rng = random.Random(1)
    item = sentence(rng, 30, 9999)
    edited = item[:10] + ["new"] + item[11:20] + item[21:]
    texts = [(1, " ".join(sentence(rng, 50) + item)), (2, " ".join(edited).upper()), (3, " ".join(sentence(rng, 80))), (4, " ".join(item[:8]))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    got = {r["doc_id"]: r for r in decontamination.find_leaks(documents(texts), items).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["score"], got[1]["first_word"], got[1]["last_word"]) == (1.0, 50, 79)
    assert 0.8 < got[2]["score"] < 1


def test_a_leak_repeated_in_many_documents_is_found_in_each(spark, documents):
    item = [f"i{k}" for k in range(40)]
    edited = [f"new{k}" if k % 6 == 5 else w for k, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    got = decontamination.find_leaks(documents([(0, " ".join(item)), *((d, " ".join(edited)) for d in range(1, 10))]), items)
    assert {r["doc_id"] for r in got.collect()} == set(range(10))


def test_leaks_without_long_unchanged_runs_are_found(spark, documents):
    item = [f"i{k}" for k in range(40)]
    edited = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    (row,) = decontamination.find_leaks(documents([(1, " ".join(edited))]), items).collect()
    assert (row["score"], row["first_word"], row["last_word"]) == (25 / 40, 0, 38)


def test_leaks_match_alignment_of_every_pair(spark, documents):
    """Copies with words changed, left out or added at random, many of them alike, and a phrase that most documents have."""
    rng = random.Random(4)
    phrase = sentence(rng, 6, 9999)
    items = {i: sentence(rng, size, 9999) + phrase for i, size in enumerate((4, 9, 20, 34, 34))}
    texts = [sentence(rng, 30) + phrase for _ in range(60)]
    for words in items.values():
        for share in (0.1, 0.15, 0.2, 0.25) * 4:
            edited = [x for w in words for x in rng.choice([["new"], [], [w, "new"]] if rng.random() < share else [[w]])]
            texts.append(sentence(rng, 10) + edited + sentence(rng, 10))
    number = defaultdict(lambda: len(number))
    arrays = [np.array([number[w] for w in words]) for words in (*items.values(), *texts)]
    best = {(d, i): decontamination.align(arrays[i], text)[0] for d, text in enumerate(arrays[len(items) :]) for i in items}
    wanted = {(d, i, score / len(items[i])) for (d, i), score in best.items() if score >= max(5, len(items[i]) / 2)}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string")
    got = decontamination.find_leaks(documents([(d, " ".join(w)) for d, w in enumerate(texts)]), table).collect()
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in got} == wanted


def test_leaks_beside_other_marks_and_in_scripts_without_spaces(spark, documents):
    items = spark.createDataFrame(
        [(1, "one two three four five six"), (2, "why is the sky so blue"), (3, "天空为什么是蓝色的"), (4, "short but whole"), (5, "no")], "item_id bigint, text string"
    )
    texts = [(1, "x one—two—three—four—five—six y"), (2, "He asked: “Why is the sky so blue”…"), (3, "问题：天空为什么是蓝色的？"), (4, "a short but whole b"), (5, "short but not whole, no")]
    got = decontamination.find_leaks(documents(texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in got} == {(i, i, 1.0) for i in range(1, 5)}


def test_licence_templates(documents):
    texts = [
        (1, "Copyright 2020 A. Writer. Released under the MIT License."), (2, "the mit license, the MIT license"),
        (3, "licensed under the Apache License 2.0"), (4, "licensed under the Apache License, version 3.0"), (5, "commit license"),
    ]
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["labels"], r["score"]) for r in licenses.find_licenses(documents(texts)).collect()}
    assert got == {
        1: (1, 7, 7, "mit", 1.0), 2: (2, 1, 4, "mit", 0.5), 3: (1, 3, 3, "apache,apache-2.0", 1.0), 4: (1, 3, 3, "apache", 0.5), 5: (0, None, None, "", 0.0),
    }


def test_standard_notices_and_whole_licence_texts(documents):
    whole = {k: re.sub("<<.*?>>", " ", licenses.TEMPLATES[k]) for k in ("mit-text", "isc", "bsd-2-clause", "bsd-3-clause")}
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License"
    texts = [*whole.values(), *(t.replace("in no event", "in any event").replace("In no event", "In any event") for t in whole.values()), gnu.format(""), gnu.format("Lesser ")]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.find_licenses(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(10)] == [*((k, 1.0) for k in whole), *[("", 0.0)] * 4, ("gpl,gpl-3.0", 1.0), ("lgpl-3.0", 1.0)]


def test_surrogates_are_consistent_and_distinct(documents):
    # People, numbers and addresses are made up for the test.
    texts = [(1, "Call +1 (052) 555-0934 or write to Maria.Lopez@mail.example.com, Maria Lopez"), (2, "+1 052 555 0934 and maria.lopez@mail.example.com"), (3, "plain text 12")]
    got = {r["doc_id"]: r for r in pii.replace_personal_data(documents(texts), b"key").collect()}
    assert [got[i]["n_replaced"] for i in (1, 2, 3)] == [3, 2, 0]
    assert got[3]["text"] == "plain text 12"
    digits = [re.sub(r"\D", "", re.search(r"\+[\d ()-]+\d", got[i]["text"])[0]) for i in (1, 2)]
    assert digits[0] == digits[1] != "10525550934"
    assert "lopez" not in (got[1]["text"] + got[2]["text"]).lower()


def test_names_and_phone_numbers_of_any_form_are_replaced(documents):
    # People and numbers are made up for the test.
    texts = [
        "John Smith met Mary Jones. Later Smith left.", "Ο Γιώργος Παπαδόπουλος ζει εδώ.", "Dr. Zanele Khumalo called", "my name is Thandiwe",
        "Call 01 23 45 67 89, 030 12345678 or (11) 98765-4321", "On 2024-01-15 10:30 New York had 1.234.567 rows, 3.14159265 each",
    ]
    got = {r["doc_id"]: r for r in pii.replace_personal_data(documents(list(enumerate(texts))), b"key").collect()}
    assert [got[i]["n_replaced"] for i in range(6)] == [3, 1, 1, 1, 3, 0]
    assert not re.search("John|Smith|Mary|Jones|Γιώργος|Παπαδόπουλος|Zanele|Khumalo|Thandiwe|4567|12345678|98765", " ".join(got[i]["text"] for i in range(5)))
    assert re.fullmatch(r"\w+ (\w+) met \w+ \w+\. Later \1 left\.", got[0]["text"])
    assert re.fullmatch(r"Call \d\d \d\d \d\d \d\d \d\d, \d{3} \d{8} or \(\d\d\) \d{5}-\d{4}", got[4]["text"])
    assert got[5]["text"] == texts[5]


def test_places_stay_and_long_names_are_replaced_whole(documents):
    # People are made up for the test.
    texts = ["Victoria Station was busy. The Station closed.", "The Grace Period ends at Florence Airport", "Maria Silva Santos Oliveira Costa came. Costa left."]
    got = {r["doc_id"]: r for r in pii.replace_personal_data(documents(list(enumerate(texts))), b"key").collect()}
    assert [got[i]["text"] for i in (0, 1)] == texts[:2]
    assert got[2]["n_replaced"] == 2 and not re.search("Maria|Silva|Santos|Oliveira|Costa", got[2]["text"])


def test_taken_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(pii, "surrogate", lambda key, kind, name, draw=0: f"{int(name) % 3 + 10 * draw + 100}")
    entities = spark.createDataFrame([("card", str(i)) for i in range(6)], "kind string, entity string")
    again = {r["entity"]: r["draw"] for r in pii.redrawn(entities, b"").collect()}
    assert again == {"3": 1, "4": 1, "5": 1}


def test_secrets_by_pattern_and_by_model(spark, documents):
    rng = random.Random(2)  # all strings are made up for the test
    draw = lambda n: "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(n))
    names = ["customer_order_total", "read_all_documents", "number_of_partitions", "maximum_row_count"]
    samples = spark.createDataFrame([(draw(40), True) for _ in range(300)] + [(n, False) for n in names * 50], "token string, random boolean")
    key = draw(40)
    texts = [(1, f"é password = 'hunter22' and {key}"), (2, "token=token:abcdefgh"), (3, "a number_of_partitions b"), (4, "AKIA" + "A1" * 8)]
    found = secrets.find_secrets(documents(texts), secrets.character_ratios(samples)).collect()
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found}
    assert got == {1: [("assign", 2, 22), ("random", 28, 68)], 2: [], 3: [], 4: [("access", 0, 20)]}


def test_ordinary_identifiers_are_no_secrets(documents):
    rng = random.Random(6)  # all strings are made up for the test
    prose = """the quick report shows how many customers order again and which products they return after the first month so the team can
    change every setting of the search index before a new version is released to all users of the document service""".split()
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(100)]
    keys += ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(100)]
    corpus = documents([(i, " ".join([*rng.choices(prose, k=60), key])) for i, key in enumerate(keys)])
    names = ["maxBufferedDocsPerThread", "customer_id_20240115", "img_20240115_103000_001", "ISBN9783161484100"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [*names, *("".join(rng.choices(letters, k=32)) for _ in range(100))]
    found = secrets.find_secrets(documents(list(enumerate(texts))), secrets.character_ratios(secrets.labelled_samples(corpus)))
    assert {r["doc_id"] for r in found.collect() if r["spans"]} == set(range(4, 104))


def test_poisson_steps_and_shares(spark, documents):
    for rate in (0.0, 0.3, 5.0, 2000.0):
        first, steps = mixing.poisson_steps(rate)
        draws = first + np.searchsorted(steps, np.random.default_rng(0).random(20_000))
        assert abs(draws.mean() - rate) < 4 * (rate / 20_000) ** 0.5 + 1e-9
    docs = documents([(2 * i, "x" * 10) for i in range(3000)] + [(2 * i + 1, "x" * 10) for i in range(500)])
    sizes = {r["source"]: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert abs(sizes["s0"] - 1750) < 250 and abs(sizes["s1"] - 1750) < 250


def test_shards_are_level_and_keep_copies_together(documents):
    rows = sharding.shard_documents(documents([(i, f"t{i // 3}") for i in range(150)]), 4).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert sorted(map(len, shards.values())) == [37, 37, 38, 38] and all(sorted(s) == list(range(len(s))) for s in shards.values())
    groups = defaultdict(set)
    for r in rows:
        groups[r["doc_id"] // 3].add(r["shard"])
    assert sum(len(s) > 1 for s in groups.values()) < len(groups) / 3  # nearly all are split at random


def test_quality_on_held_out_labels(spark, documents):
    rng = random.Random(3)
    texts = [(i, " ".join(sentence(rng, 60)) if i % 2 else "!! ## ".join(sentence(rng, 60)).upper()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    docs = documents(texts)
    features = quality.describe(docs, quality.word_vectors(docs))
    scores = {r["doc_id"]: r["predicted"] for r in quality.score(features, quality.train(features, labels)).collect()}
    assert sum(scores[i] == i % 2 for i in range(200, 300)) >= 95
    assert {r["score"] for r in quality.score(features, quality.train(features, labels.limit(0))).collect()} == {0.5}


def everything(docs, benchmark):
    yield "repeats", repeats.remove_repeated_passages(docs)
    yield "similar", ngram_join.similar_documents(docs)
    yield "copies", exact_dedup.remove_copies([docs])
    yield "licences", licenses.find_licenses(docs)
    yield "personal data", pii.replace_personal_data(docs, b"key")
    yield "secrets", secrets.find_secrets(docs, secrets.character_ratios(secrets.labelled_samples(docs)))
    yield "shards", sharding.shard_documents(docs)
    yield "quality", quality.describe(docs, quality.word_vectors(docs))
    yield "leaks", decontamination.find_leaks(docs, benchmark)
    yield "mixture", mixing.mix_sources(docs)


def test_odd_rows_and_empty_tables(spark, documents, odd):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string")
    for rows in (odd, []):
        for name, result in everything(documents(rows), benchmark):
            count = len(result.collect())
            assert name in ("leaks", "mixture") or count == len(rows), name
