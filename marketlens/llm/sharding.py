"""Shard documents so that linked ones meet and every shard has as many rows.

Balanced label propagation: documents start in random shards. In each round
every linked document asks to move to the shard where most of its neighbours
are. Between two shards only as many documents move as come back or as there is
room for; who moves is drawn by a hash. Documents without links go anywhere: they
make way for linked ones. At the end documents beyond a shard's quota fill the
free places of the others, so shard sizes differ by one at most.

Null and empty texts are equal texts. Repeated rows are documents of their own.
A group of links larger than a shard is spread over several. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import store

RANK_ROWS = 100_000
"""Rows ranked in one task."""


def _draw(*of) -> Column:
    """A uniform value from 0 to 1 hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / float(1 << 53)


def propagate(links: DataFrame, shards: int, quota: float, rounds: int = 6, seed: int = 0) -> DataFrame:
    """Shards (columns node, shard) that bring linked nodes together, ``quota`` nodes in each at most.

    ``links`` has columns node and hub. Nodes with the same hub are linked; the
    hub stands where most of its nodes are.
    """
    start = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(shards)).cast("int")
    labels = links.select("node", "hub", start.alias("shard"))
    for turn in range(rounds):
        labels = store(labels, "shards")
        votes = labels.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("votes"))
        rank = Window.partitionBy("hub").orderBy(F.desc("votes"), _draw(F.lit(seed), "hub", "shard"))
        hubs = votes.withColumn("rank", F.row_number().over(rank)).where("rank = 1").select("hub", F.col("shard").alias("wish"))
        asked = labels.join(hubs, "hub")
        flows = {(r["shard"], r["wish"]): r["n"] for r in asked.groupBy("shard", "wish").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [sum(n for (source, _), n in flows.items() if source == k) for k in range(shards)]
        wanted = [sum(n for (source, target), n in flows.items() if target == k != source) for k in range(shards)]
        share = F.lit(1.0)
        for (source, target), n in flows.items():
            if source != target:
                room = max(0.0, quota - rows[target]) * n / wanted[target]
                allowed = min(1.0, (flows.get((target, source), 0) + room) / n)
                share = F.when((F.col("shard") == source) & (F.col("wish") == target), allowed).otherwise(share)
        if not sum(wanted):
            break
        moves = _draw(F.lit(seed + turn + 1), "node") < share
        labels = asked.select("node", "hub", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return labels.select("node", "shard")


def level(rows: DataFrame, shards: int) -> DataFrame:
    """Turn preferred shards (columns node, shard, linked) into exact ones with gapless slots.

    Rows are numbered in buckets of bounded size plus the sizes of the buckets
    before. Linked rows come first, so unlinked ones make way.
    """
    total = rows.count()
    buckets = F.lit(1 + total // (RANK_ROWS * shards))
    rows = rows.withColumn("bucket", F.when(F.col("linked"), 0).otherwise(buckets) + F.pmod(F.xxhash64("node"), buckets))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    order = Window.partitionBy("shard", "bucket").orderBy("node")
    ranked = rows.join(offsets, ["shard", "bucket"]).withColumn("rank", F.row_number().over(order) - 1 + F.col("offset"))
    counts = {r["shard"]: r["n"] for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    quotas = [total // shards + (k < total % shards) for k in range(shards)]
    shard, slot = F.col("shard"), F.col("rank")
    spare, surplus = F.lit(None).cast("bigint"), 0
    for k in range(shards):
        over = (F.col("shard") == k) & (F.col("rank") >= quotas[k])
        spare = F.when(over, F.col("rank") - quotas[k] + surplus).otherwise(spare)
        surplus += max(0, counts.get(k, 0) - quotas[k])
    free = 0
    for k in range(shards):
        gap = max(0, quotas[k] - counts.get(k, 0))
        here = (F.col("spare") >= free) & (F.col("spare") < free + gap)
        shard = F.when(here, k).otherwise(shard)
        slot = F.when(here, F.col("spare") - free + counts.get(k, 0)).otherwise(slot)
        free += gap
    return ranked.withColumn("spare", spare).withColumns({"shard": shard.cast("int"), "slot": slot.cast("bigint")}).drop(
        "bucket", "offset", "rank", "spare"
    )


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shards of equal row counts that keep equal texts together as far as quotas allow.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (from 0) and slot (from 0 within the shard, without gaps).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hub"), F.monotonically_increasing_id().alias("node"),
    )
    rows = store(rows, "documents")
    groups = rows.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hub")
    near = propagate(rows.join(groups, "hub").select("node", "hub"), shards, rows.count() / shards, seed=seed)
    anywhere = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(shards)).cast("int")
    placed = rows.select("node").join(near, "node", "left").select(
        "node", F.col("shard").isNotNull().alias("linked"), F.coalesce("shard", anywhere).alias("shard")
    )
    return rows.drop("hub").join(level(store(placed, "shards"), shards).drop("linked"), "node").drop("node")


def balanced_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    sharded = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
