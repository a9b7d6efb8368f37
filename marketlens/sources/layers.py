"""Stored tables that take small batches without being rewritten.

The folder of a table holds the rows of its last full load. Each later batch is
added beside them as a numbered layer under ``_changes``, so a batch writes no
more than its own rows. Which row of a key counts is settled on reading: the one
with the smallest ``line_no``, and among equals the one stored first. In tables
without a key, a row counts once. Adding a batch again therefore changes nothing.

A layer counts once its ``_SUCCESS`` file is there; what a stopped write left is
ignored. Now and then layers are merged into a new one that stands for them all.
Replaced layers stay on disk until the next full load, which overwrites the folder.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators.dedup import MOST_SENT, first_by_order, split_by_hash
from marketlens.sources.warehouse import TABLE_COMPRESSION

FILE_BYTES = 128 << 20
"""About how large a merged file gets."""
MOST_LAYERS = 20
"""Layers that may pile up before ``tidy`` merges them."""
SENT_WHOLE = 2 << 20
"""Stored bytes of changes that Spark still sends whole to every task, as it does with small tables."""
LAYER, COVERS = "layer", "_covers-"
LAST_LINE = (1 << 63) - 1


class Layer(NamedTuple):
    """One complete layer; number 0 is the full load. It also stands for all layers from ``covers`` on."""

    number: int
    path: str
    covers: int


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list:
    fs, p = file_system(spark, path)
    return list(fs.listStatus(p)) if fs.exists(p) else []


def _changes(table: str) -> str:
    return f"{table.rstrip('/')}/_changes"


def complete_layers(spark: SparkSession, table: str) -> list[Layer]:
    """All layers that were written to their end, also those that others replaced since."""
    found = []
    for child in _children(spark, _changes(table)):
        name = child.getPath().getName()
        number, path = int(name.removeprefix(f"{LAYER}=")), f"{_changes(table)}/{name}"
        files = {c.getPath().getName() for c in _children(spark, path)}
        if "_SUCCESS" in files:
            covers = [int(f.removeprefix(COVERS)) for f in files if f.startswith(COVERS)]
            found.append(Layer(number, path, min(covers, default=number)))
    if any(not c.getPath().getName().startswith(("_", ".")) for c in _children(spark, table)):
        found.append(Layer(0, table, 0))
    return sorted(found)


def layers(spark: SparkSession, table: str, until: int | None = None) -> list[Layer]:
    """The layers that make up the table, oldest first; as it was after layer ``until``, if given."""
    live: list[Layer] = []
    for layer in reversed(complete_layers(spark, table)):
        if (until is None or layer.number <= until) and (not live or layer.number < live[-1].covers):
            live.append(layer)
    return live[::-1]


def stored_size(spark: SparkSession, parts: list[Layer]) -> tuple[int, int]:
    """Number of data files in these layers, and their bytes."""
    files = [c.getLen() for part in parts for c in _children(spark, part.path) if not c.getPath().getName().startswith(("_", "."))]
    return len(files), sum(files)


def next_layer(spark: SparkSession, table: str) -> int:
    """The number that the next layer gets; numbers of stopped writes aren't used again."""
    taken = [int(c.getPath().getName().removeprefix(f"{LAYER}=")) for c in _children(spark, _changes(table))]
    return max(taken, default=0) + 1


def add_layer(rows: DataFrame, table: str, covers: int | None = None) -> int:
    """Add a batch as a new layer and return its number. With ``covers``, it replaces all layers from that number on."""
    spark = rows.sparkSession
    number = next_layer(spark, table)
    path = f"{_changes(table)}/{LAYER}={number}"
    if covers is not None:
        fs, marker = file_system(spark, f"{path}/{COVERS}{covers}")
        fs.create(marker).close()
    rows.write.mode("append").option("compression", TABLE_COMPRESSION).parquet(path)
    return number


def _read_changes(spark: SparkSession, table: str, parts: list[Layer]) -> DataFrame:
    reader = spark.read.option("basePath", _changes(table)).option("mergeSchema", True)
    return reader.parquet(*[part.path for part in parts]).withColumnRenamed(LAYER, "_layer")


def _same(columns: list[str]):
    """A join condition on equal columns, nulls being equal."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    return same


def _first_rows(changes: DataFrame, key: str | None) -> DataFrame:
    if key is None:
        return changes.drop("_layer").dropDuplicates()
    return first_by_order(changes, key, ["line_no", "_layer"]).drop("_layer")


def read_layers(spark: SparkSession, table: str, key: str | None, until: int | None = None) -> DataFrame:
    """The table's current rows: one for each ``key``, or each different row where there is no key.

    Only rows that the changes touch are compared. While these are few, Spark
    sends them to the tasks that read the loaded rows, which stay where they are.
    Of larger changes, hashes are sent, and only loaded rows that they meet move.
    """
    parts = layers(spark, table, until)
    if not parts:
        raise FileNotFoundError(f"no table at {table}")
    whole = parts[0].covers == 0
    loaded = spark.read.parquet(parts[0].path) if whole else None
    if parts[whole:] == []:
        return loaded
    changes = _read_changes(spark, table, parts[whole:])
    new = _first_rows(changes, key)
    if loaded is None:
        return new
    shared = [key] if key else [c for c in new.columns if c in loaded.columns]
    alike = [c for c in shared if new.schema[c].dataType == loaded.schema[c].dataType]
    large = stored_size(spark, parts[whole:])[1] > SENT_WHOLE
    if large and alike and changes.count() <= MOST_SENT:
        hashes = changes.select(F.xxhash64(*alike).alias("_hash")).distinct()
        touched, others = split_by_hash(loaded, alike, hashes)
        return _settled(touched, new, key, shared).unionByName(others, allowMissingColumns=True)
    return _settled(loaded, new, key, shared)


def _settled(loaded: DataFrame, new: DataFrame, key: str | None, shared: list[str]) -> DataFrame:
    """The rows that count of loaded and new ones, each without repeats; ``shared`` columns tell equal rows."""
    met = loaded.alias("a").join(new.alias("b"), _same(shared), "left_semi")
    if key is None:
        return loaded.unionByName(new.alias("a").join(met.alias("b"), _same(shared), "left_anti"), allowMissingColumns=True)
    line = lambda side: F.coalesce(F.col(f"{side}.line_no"), F.lit(LAST_LINE))
    staying = met.select(key, "line_no").alias("b")
    winners = new.alias("a").join(staying, _same([key]) & (line("b") <= line("a")), "left_anti")
    return loaded.alias("a").join(winners.alias("b"), _same([key]), "left_anti").unionByName(winners, allowMissingColumns=True)


def merge_files(spark: SparkSession, table: str, key: str | None, changes_only: bool = False) -> None:
    """Write the current rows, or those of the changes, as one layer of few files that replaces the others."""
    parts = [p for p in layers(spark, table) if not changes_only or p.covers > 0]
    files, size = stored_size(spark, parts)
    if files < 2:
        return
    rows = _first_rows(_read_changes(spark, table, parts), key) if changes_only else read_layers(spark, table, key)
    add_layer(rows.coalesce(max(1, min(files, -(-size // FILE_BYTES)))), table, parts[0].covers)


def tidy(spark: SparkSession, table: str, key: str | None) -> None:
    """Merge the layers once many have piled up, and the whole table once the changes reach a quarter of it."""
    parts = layers(spark, table)
    if len(parts) > MOST_LAYERS:
        changes = [p for p in parts if p.covers > 0]
        merge_files(spark, table, key, changes_only=4 * stored_size(spark, changes)[1] < stored_size(spark, parts)[1])
