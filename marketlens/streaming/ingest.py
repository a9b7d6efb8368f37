"""Keep a cleaned warehouse table current from a stream of raw extract rows.

Each micro-batch is cleaned and added to the stored table as a layer, so it
writes no more than its own rows. Readers find one row per key, the one with the
smallest ``line_no``: late rows can still replace earlier ones. A batch that is
replayed after a stop adds rows that are there already, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_SCHEMAS
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.layers import add_layer, file_system, read_layers, tidy
from marketlens.sources.raw import nan_to_null


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows with the source's declared schema.

    ``source`` is a folder of arriving files, or a single file (streamed as it stands).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        folder, base = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(source)


def maintain_table(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint_dir: str, key: str,
                   clean, wait: bool = True):
    """Add everything available now to the table at ``table_dir``; returns the query, finished unless ``wait`` is off."""
    ensure_checkpoint_dir(spark)

    def merge(batch: DataFrame, _: int) -> None:
        add_layer(clean(nan_to_null(batch)), table_dir)
        tidy(batch.sparkSession, table_dir, key)

    query = (
        stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_maintained(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    return read_layers(spark, table_dir, key)
