"""Similarity join of documents on their word shingles, by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact:

1. Shingles have one global order: by hash, with shingles that many documents
   share last. Two linked sets share a shingle among the first few of each (the
   prefix), so only sets with a common prefix shingle are compared.
2. Sets with the same prefix and the same size form one group. Pairs of groups
   are ruled out by size, by the place of the common shingle and by a 512-bit
   parity sketch: every shingle in only one of two sets flips one bit, so more
   differing bits than the threshold allows prove that the sets don't link.
3. The members of the groups that are left are split into clusters. Two linked
   sets differ in a limited number of shingles. Dealt to more bins than that,
   an equal bin; sets without one don't link.
4. Within a cluster, parity sketches as long as the sets themselves (one bit a
   shingle) rule out pairs of long sets, for which 512 bits are too few.
5. The sets of the clusters that are left are compared in full.

Only stars (a node and the smallest node it reaches) leave a task, never all
pairs of a group. Long lists and large clusters are cut into blocks, and pairs
of blocks are compared in tasks of their own.

Texts without words have an empty set and link with nothing. Null texts count
as empty. Repeated rows link like copies. Columns other than ``doc_id`` and
``text`` are ignored; a null ``doc_id`` never names a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import tokens
from marketlens.llm.graph import components, local_stars
from marketlens.llm.tables import KeyBits, run_starts, store, whole_runs

BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1 << 20
"""Sizes of the blocks in which long lists and large clusters are compared."""
BLOCK_BITS = 1 << 22
"""As ``BLOCK_SHINGLES``, where a set is sent as one bit a shingle."""
SKETCH_WORDS = 8
COMMON_SHARE = 0.001
"""Shingles in about this share of the documents or more come last in the order."""
MAX_COMMON = 1_000_000
"""Most shingles treated as common. The order affects speed alone, never the result."""

_SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]


class Sets:
    """Distinct shingle hashes of each text in a batch, sorted within each text."""

    def __init__(self, column: pa.Array, n: int):
        words = tokens.hash_words(column, fold=tokens.ASCII_LOWER)
        starts, counts = tokens.ngram_starts(words.bounds, n)
        hashes = tokens.hash_ngrams(words.hashes, starts, n)
        owner = np.repeat(np.arange(len(counts)), counts)
        lengths = np.diff(words.bounds)
        for length in range(1, n):
            short = np.flatnonzero(lengths == length)
            hashes = np.concatenate([hashes, tokens.hash_ngrams(words.hashes, words.bounds[short], length)])
            owner = np.concatenate([owner, short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = hashes[new], owner[new]
        self.sizes = np.bincount(self.owner, minlength=len(column))
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    def keys(self) -> np.ndarray:
        """One 64-bit key for each set, whatever text it comes from."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.owner, tokens.mix(self.hashes + np.uint64(1)))
        return tokens.mix(sums + self.sizes.astype(np.uint64))


def _need(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common shingles with which sets of these sizes link."""
    return -(-(a + b) * percent // (100 + percent))


def _common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Hashes of the shingles that a large share of the documents has.

    A shingle with this share has it in some block of documents as well, so
    each block reports its own frequent shingles and the reports are summed.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches):
            hashes, counts = np.unique(Sets(batch.column("text"), n).hashes, return_counts=True)
            often = counts >= max(3, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"]
            )

    least = max(8, COMMON_SHARE / 2 * docs.count())
    found = (
        docs.select("text").mapInArrow(frequent, "shingle bigint, n bigint")
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        .orderBy(F.desc("n"), "shingle").limit(MAX_COMMON)
    )
    return np.sort(found.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _profile(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: size and key of its set, the set's prefix and its two sketches."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in tokens.text_blocks(batches):
            sets = Sets(batch.column("text"), n)
            at = np.minimum(np.searchsorted(last, sets.hashes), max(len(last) - 1, 0))
            late = last[at] == sets.hashes if len(last) else np.zeros(len(sets.hashes), bool)
            ranked = sets.hashes[np.lexsort((sets.hashes, late, sets.owner))]
            lengths = np.where(sets.sizes > 0, sets.sizes + (-sets.sizes * percent // 100) + 1, 0)
            prefix = ranked[tokens.ranges(sets.bounds[:-1], lengths)]
            sketch = np.zeros((batch.num_rows, SKETCH_WORDS), np.uint64)
            bits = tokens.mix(sets.hashes)
            np.bitwise_xor.at(
                sketch,
                (sets.owner, (bits >> np.uint64(6)) % np.uint64(SKETCH_WORDS)),
                np.uint64(1) << (bits & np.uint64(63)),
            )
            words = 1 << np.ceil(np.log2(np.maximum(sets.sizes / 64, 1))).astype(np.int64)
            ends = np.cumsum(words)
            place = (ends - words)[sets.owner] + ((bits >> np.uint64(6)).astype(np.int64) & (words - 1)[sets.owner])
            parity = np.zeros(int(ends[-1]), np.uint64)
            np.bitwise_xor.at(parity, place, np.uint64(1) << (bits & np.uint64(63)))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sets.sizes), pa.array(sets.keys().view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix.view(np.int64))),
                    pa.array([parity[e - w : e].tobytes() for e, w in zip(ends, words, strict=True)], pa.binary()),
                    *(pa.array(sketch[:, k].view(np.int64)) for k in range(SKETCH_WORDS)),
                ],
                names=["doc_id", "n_shingles", "set_key", "prefix", "parity", *_SKETCH],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{s} bigint" for s in _SKETCH)
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {id_type}, n_shingles bigint, set_key bigint, prefix array<bigint>, parity binary, {columns}"
    )


def _cut_in_blocks(rows: DataFrame, blocks: Column, key: str) -> DataFrame:
    """Deal the rows of a list to pairs of its blocks (columns lo, hi), so that any two rows meet."""
    blocks = blocks.cast("int")
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
        .drop("other")
    )


def _neighbours(table: pa.Table, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within runs of equal keys, one distance at a time."""
    starts = run_starts(table, keys)
    end = np.repeat(np.append(starts[1:], table.num_rows), np.diff(np.append(starts, table.num_rows)))
    left, distance = np.arange(table.num_rows), 0
    while True:
        distance += 1
        left = left[left + distance < end[left]]
        if not len(left):
            return
        yield left, left + distance


def _bits(table: pa.Table, end: str = "") -> np.ndarray:
    """The sketch of each row, unsigned, as numpy counts the bits of a negative number's absolute value."""
    return np.stack([table.column(f"{end}{s}").to_numpy() for s in _SKETCH], axis=1).view(np.uint64)


def _group_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links between groups whose members may link, as stars."""
    postings = groups.select("group_key", F.posexplode("prefix").alias("place", "shingle"))
    listed = postings.withColumn("listed", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("listed > 1")
    ends = [c for s in _SKETCH for c in (F.col(f"all_{s}"), F.col(f"any_{s}").bitwiseXOR(F.col(f"all_{s}")).alias(f"mixed_{s}"))]
    rows = _cut_in_blocks(
        listed.join(groups.select("group_key", "n_shingles", *ends), "group_key"), F.ceil(F.col("listed") / BLOCK_ROWS), "group_key"
    ).drop("listed", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["shingle", "lo", "hi"]):
            size, place, group = (table.column(c).to_numpy() for c in ("n_shingles", "place", "group_key"))
            bits, mixed = (_bits(table, f"{end}_") for end in ("all", "mixed"))
            found = []
            for a, b in _neighbours(table, ["shingle", "lo", "hi"]):
                need = _need(size[a], size[b], percent)
                reach = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
                ok = (np.minimum(size[a], size[b]) >= need) & (reach >= need)
                a, b, need = a[ok], b[ok], need[ok]
                differ = np.bitwise_count((bits[a] ^ bits[b]) & ~mixed[a] & ~mixed[b]).sum(axis=1, dtype=np.int64)
                ok = differ <= size[a] + size[b] - 2 * need
                found.append((group[a[ok]], group[b[ok]]))
            if found:
                a, b = local_stars(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keys = ["shingle", "lo", "hi"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")


def _bin_links(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between candidate sets with an equal bin of shingles: each set with the smallest of that bin.

    The number of bins follows from the size. Sizes are classed so that linked
    sets are in the same class or in neighbouring ones, and every set is binned
    for its own class and the next. A bin with few shingles is easily equal by
    chance, so a set marks its full bins alone if it has more of them than a
    linked set can differ in. Otherwise it marks all its bins, and one more mark
    stands for the empty ones where only those might be equal.
    """
    candidates = docs.sparkSession.sparkContext.broadcast(KeyBits.of(members, "set_key"))
    ratio = max(100 / percent, 1.01)
    load = 0.45 / (ratio - 1)
    enough = max(1, round(load))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches):
            sets = Sets(batch.column("text"), n)
            keys, first = np.unique(sets.keys(), return_index=True)
            hit = candidates.value.may_hold(keys) & (sets.sizes[first] > 0)
            keys, first = keys[hit], first[hit]
            size = sets.sizes[first]
            shingles = sets.hashes[tokens.ranges(sets.bounds[first], size)]
            owner = np.repeat(np.arange(len(keys)), size)
            level = np.floor(np.log(np.maximum(size, 1)) / np.log(ratio) + 1e-9).astype(np.int64)
            most = np.floor(size * (ratio - 1) + 1e-9)
            for own in (level, level + 1):
                count = (ratio ** (own - 1) / load).astype(np.int64) + 1
                offset = np.cumsum(count) - count
                place = offset[owner] + (tokens.mix(shingles) % count[owner].astype(np.uint64)).astype(np.int64)
                sums = np.zeros(int(count.sum()), np.uint64)
                np.add.at(sums, place, tokens.mix(shingles + np.uint64(7)))
                held = np.bincount(place, minlength=len(sums))
                used = np.flatnonzero(held)
                of = np.searchsorted(offset, used, side="right") - 1
                weak = np.bincount(of, minlength=len(keys)) <= most
                full = held[used] >= enough
                marked = full | (np.bincount(of[full], minlength=len(keys)) <= most)[of]
                used, of = used[marked], of[marked]
                label = tokens.mix(own.astype(np.uint64) + np.uint64(1))
                marks = tokens.mix(sums[used] + label[of] * (used - offset[of] + 2).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([marks, label[weak]]).view(np.int64)), pa.array(np.concatenate([keys[of], keys[weak]]).view(np.int64))],
                    names=["mark", "a"],
                )

    low = F.min("a").over(Window.partitionBy("mark"))
    return docs.select("text").mapInArrow(bins, "mark bigint, a bigint").withColumn("b", low).where("a != b").select("a", "b").distinct()


def _clustered(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The linked sets, each with its cluster and the number of shingles in that cluster (``listed``)."""
    clusters = components(links).withColumnsRenamed({"node": "set_key", "component": "cluster"})
    members = store(sets.join(clusters, "set_key"), "members")
    return members.join(members.groupBy("cluster").agg(F.sum("n_shingles").alias("listed")), "cluster")


def _parity_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one cluster whose parity sketches are close enough, as stars."""
    keys = ["cluster", "lo", "hi"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, keys):
            starts = run_starts(table, keys)
            for first, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
                run = table.slice(first, end - first).sort_by("n_shingles")
                key = run.column("set_key").to_numpy()
                a, b = _close(run, percent)
                a, b = local_stars(key[a], key[b])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def _close(run: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
        size, block = run.column("n_shingles").to_numpy(), run.column("block").to_numpy()
        apart = run.column("lo")[0].as_py() != run.column("hi")[0].as_py()
        parity = [np.frombuffer(x.as_py(), np.uint64) for x in run.column("parity")]
        words = np.array([len(x) for x in parity])
        last = np.searchsorted(size, size * 100 // percent, side="right")
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in np.unique(words):
            first, end = np.searchsorted(words, width), np.searchsorted(words, width, side="right")
            folded = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in parity[first : last[end - 1]]])
            for i in range(first, end):
                differ = np.bitwise_count(folded[i + 1 - first : last[i] - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64)
                j = np.arange(i + 1, last[i])
                ok = differ <= size[i] + size[j] - 2 * _need(size[i], size[j], percent)
                if apart:
                    ok &= block[j] != block[i]
                left.append(np.full(int(ok.sum()), i))
                right.append(j[ok])
        return np.concatenate(left), np.concatenate(right)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")


def _full_sets(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The candidates' whole shingle sets, computed again from the texts."""
    candidates = docs.sparkSession.sparkContext.broadcast(KeyBits.of(members, "set_key"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches):
            sets = Sets(batch.column("text"), n)
            keys, first = np.unique(sets.keys(), return_index=True)
            hit = candidates.value.may_hold(keys)
            chosen = [sets.hashes[sets.bounds[i] : sets.bounds[i + 1]].tobytes() for i in first[hit]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[hit].view(np.int64)), pa.array(chosen, pa.binary())], names=["set_key", "shingles"]
            )

    return docs.select("text").mapInArrow(sets_of, "set_key bigint, shingles binary")


def _set_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one cluster that reach the threshold, as stars, and each set's linked documents."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["cluster", "lo", "hi"]
        for table in whole_runs(batches, keys):
            starts = run_starts(table, keys)
            for first, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
                run = table.slice(first, end - first)
                key, index = np.unique(run.column("set_key").to_numpy(), return_index=True)
                if len(key) < 2:
                    continue
                run = run.take(pa.array(index))
                yield _linked(run, key, int(run.column("lo")[0].as_py()), int(run.column("hi")[0].as_py()))

    def _linked(run: pa.Table, key: np.ndarray, lo: int, hi: int) -> pa.RecordBatch:
        packed = [np.frombuffer(x.as_py(), np.uint64) for x in run.column("shingles")]
        size, docs, block = np.array([len(x) for x in packed]), run.column("n_docs").to_numpy(), run.column("block").to_numpy()
        sketch = _bits(run)
        ids = np.unique(np.concatenate(packed), return_inverse=True)[1]
        bounds = np.concatenate([[0], np.cumsum(size)])
        mark = np.zeros(ids.max() + 1, np.int32)
        partners, ends = np.zeros(len(key), np.int64), []
        for i in range(len(key) - 1):
            j = np.arange(i + 1, len(key))
            if lo != hi:
                j = j[block[j] != block[i]]
            need = _need(size[i], size[j], percent)
            differ = np.bitwise_count(sketch[j] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            ok = (np.minimum(size[i], size[j]) >= need) & (differ <= size[i] + size[j] - 2 * need)
            j, need = j[ok], need[ok]
            if not len(j):
                continue
            own = ids[bounds[i] : bounds[i + 1]]
            mark[own] = 1
            both = np.add.reduceat(mark[ids[tokens.ranges(bounds[j], size[j])]], np.cumsum(size[j]) - size[j])
            mark[own] = 0
            j = j[both >= need]
            partners[i] += docs[j].sum()
            partners[j] += docs[i]
            ends.append((np.full(len(j), i), j))
        target = np.arange(len(key))
        if ends:
            a, b = local_stars(*(np.concatenate(x) for x in zip(*ends, strict=True)))
            target[a] = b
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(key[target]), pa.array(partners)], names=["a", "b", "n_links"])

    keys = ["cluster", "lo", "hi"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "a bigint, b bigint, n_links bigint")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles are similar by ``percent`` or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by
    links, its own included) and n_links (documents it links with).
    """
    docs = docs.select("doc_id", "text")
    profile = _profile(docs, n, percent, _common_shingles(docs, n))
    profile = store(profile.withColumn("group_key", F.xxhash64("prefix", "n_shingles")), "shingles")
    filled = profile.where("n_shingles > 0")
    sets = filled.groupBy("set_key").agg(
        F.count(F.lit(1)).alias("n_docs"), *(F.first(c).alias(c) for c in ("group_key", "n_shingles", "parity", *_SKETCH))
    )
    sets = store(sets, "sets")
    groups = filled.groupBy("group_key").agg(
        (F.min("set_key") != F.max("set_key")).alias("mixed"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"),
        *(f(s).alias(f"{end}_{s}") for s in _SKETCH for end, f in (("all", F.bit_and), ("any", F.bit_or))),
    )
    groups = store(groups, "groups")
    links = store(_group_links(groups, percent), "group-links")
    alike = groups.where("mixed").select("group_key")
    listed = links.select(F.col("a").alias("group_key")).union(links.select("b")).union(alike).distinct()
    candidates = store(sets.join(listed, "group_key", "left_semi").select("set_key"), "candidates")
    near = _clustered(sets.select("set_key", "n_shingles", "parity"), _bin_links(docs, candidates, n, percent))
    close = _parity_links(_cut_in_blocks(near, F.ceil(F.col("listed") / BLOCK_BITS), "set_key"), percent)
    members = _clustered(sets.select("set_key", "n_docs", "n_shingles", *_SKETCH), close)
    full = members.drop("n_shingles").join(_full_sets(docs, members, n), "set_key")
    full = _cut_in_blocks(full, F.ceil(F.col("listed") / BLOCK_SHINGLES), "set_key")
    found = store(_set_links(full, percent), "set-links")
    joined = components(found.select("a", "b")).withColumnRenamed("node", "set_key")
    links = found.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("linked"))
    facts = sets.select("set_key", "n_docs").join(joined, "set_key", "left").join(links, "set_key", "left")
    facts = facts.select("set_key", F.coalesce("component", "set_key").alias("component"), (F.coalesce("linked", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    lowest = profile.groupBy("set_key").agg(F.min("doc_id").alias("low")).join(facts, "set_key")
    names = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    known = lowest.join(names, "component").select("set_key", "component_id", "n_links")
    linked = F.col("n_shingles") > 0
    return profile.join(known, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 percent or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=3, percent=90)
