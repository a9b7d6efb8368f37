"""Warehouse tables (Parquet), staging copies and headered text exports.

Every write replaces its target, so a rerun never appends. Text is written
compressed (gzip), as it would take several times the space of the tables.
Tables are written with zstd, which takes about half the space for random ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

TABLE_COMPRESSION = "zstd"
TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    path = table_path(root, name)
    writer = df.write.mode("overwrite").option("compression", TABLE_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _text_writer(df: DataFrame):
    return (
        df.write.mode("overwrite").option("header", True).option("escape", '"').option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TEXT_TIMESTAMP).option("timestampFormat", TEXT_TIMESTAMP)
    )


def write_staging(df: DataFrame, root: str, name: str) -> str:
    """A headered CSV copy of a cleaned table, named ``staged_<name>``."""
    path = table_path(root, f"staged_{name}")
    _text_writer(df).csv(path)
    return path


def export_text(df: DataFrame, root: str, name: str) -> str:
    """A headered CSV export whose timestamps read 'YYYY-MM-DD HH:MM:SS'."""
    path = table_path(root, name)
    _text_writer(df).csv(path)
    return path


def read_text_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"')
        .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TEXT_TIMESTAMP).option("timestampFormat", TEXT_TIMESTAMP)
        .csv(path)
    )
