"""The whole chain from documents to shards, on invented texts."""

import random

import corpus_pipeline


def stored(spark, documents, path, rows, labels, items):
    documents(rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_junk_copies_and_leaks_go_and_the_rest_is_dealt(spark, documents, tmp_path):
    rng = random.Random(9)
    text = lambda n=80: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    good = [text() for _ in range(120)]
    item = text(30)
    rows = [(i, t) for i, t in enumerate(good)]
    rows += [(200 + i, " ".join(["!!", "##", "$$"][rng.randrange(3)] for _ in range(80))) for i in range(60)]  # junk
    rows += [(300 + i, good[i] + " end") for i in range(20)]  # near copies
    rows += [(400 + i, f"{text(20)} {item} {text(20)}") for i in range(5)]  # leaks
    folder = stored(spark, documents, tmp_path, rows, [(i, int(not 200 <= i < 300), 0) for i, _ in rows], [(1, item)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        docs = docs.checkpoint()
        kept.append({r["doc_id"] for r in docs.collect()})
    assert not any(200 <= i < 300 for i in kept[0]) and len(kept[0]) >= 140
    assert kept[1] == {i for i in kept[0] if not 300 <= i < 400 or i - 300 not in kept[0]}
    assert kept[2] == {i for i in kept[1] if i < 400}
    final = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in final} <= kept[2] and len(final) > 80
    sizes = [sum(r["shard"] == k for r in final) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_odd_rows_and_empty_tables(spark, documents, odd, tmp_path):
    for name, rows in (("odd", odd), ("empty", [])):
        folder = stored(spark, documents, tmp_path / name, rows, [(1, 1, 0), (4, 0, None)][: len(rows)], [(1, None), (2, "")])
        assert corpus_pipeline.run(spark, folder).count() <= 3 * len(rows)
