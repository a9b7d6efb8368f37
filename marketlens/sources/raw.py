"""Raw extracts: read each source with its declared schema.

A source is a Parquet file or folder (``<root>/<name>.parquet``) or, for
text deliveries, a headered CSV (``<root>/<name>.csv``). Declared columns are
cast to their declared types; extra columns are kept after them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketlens.schemas import RAW_SCHEMAS

# Text tokens that mean "no value" in delimited deliveries.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


class RawSourceError(RuntimeError):
    """A raw source is missing, unreadable or lacks a declared column."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise RawSourceError(f"{name}: missing declared columns {missing}")
    declared = []
    for f in schema.fields:
        col = F.col(f.name)
        declared.append(col if present[f.name] == f.dataType else col.cast(f.dataType).alias(f.name))
    extras = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*declared, *extras)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Free text may hold quoted line breaks and doubled quotes.
    df = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("mode", "FAILFAST").csv(path)
    )
    text = [
        F.when(F.col(c).isin(*CSV_NULL_TOKENS), None).otherwise(F.col(c)).alias(c) for c in df.columns
    ]
    df = df.select(*text)
    typed = []
    for f in schema.fields:
        if f.name in df.columns and f.dataType != T.StringType():
            typed.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in df.columns:
            typed.append(F.col(f.name))
    extras = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*typed, *extras)


def read_raw(spark: SparkSession, root: str, name: str, prefix: str = "") -> DataFrame:
    """One raw source as a DataFrame with its declared column types.

    ``prefix`` comes before the names of a delivery's files, where one folder holds several.
    Double columns have NaN turned into null, since NaN compares greater
    than every number in Spark.
    """
    schema = RAW_SCHEMAS[name]
    root = root.rstrip("/")
    parquet, csv = f"{root}/{prefix}{name}.parquet", f"{root}/{prefix}{name}.csv"
    if _exists(spark, parquet):
        df = spark.read.parquet(parquet)
    elif _exists(spark, csv):
        df = _read_csv(spark, csv, schema)
    else:
        raise RawSourceError(f"{name}: no source at {parquet} or {csv}")
    return nan_to_null(_conform(df, schema, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw_tables(spark: SparkSession, root: str, names=None, prefix: str = "") -> tuple[dict[str, DataFrame], dict[str, str]]:
    """All raw sources that can be opened, and an error message per source that cannot."""
    tables, failures = {}, {}
    for name in names or RAW_SCHEMAS:
        try:
            tables[name] = read_raw(spark, root, name, prefix)
        except Exception as exc:  # any failure isolates this source only
            failures[name] = f"{type(exc).__name__}: {exc}"[:500]
    return tables, failures


def read_sound_tables(spark: SparkSession, root: str, names=None, prefix: str = "") -> tuple[dict[str, DataFrame], dict[str, str]]:
    """As ``read_raw_tables``, but every source is read to its end first, so damaged data counts as a failure too."""
    tables, failures = read_raw_tables(spark, root, names, prefix)
    if tables:
        for row in ingest_check(spark, root, list(tables), prefix).where("not loaded").collect():
            failures[row["table_name"]] = row["error"]
            del tables[row["table_name"]]
    return tables, failures


def _full_read_count(df: DataFrame) -> int:
    # Touch every column so that decoding and type errors surface here.
    touched = [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("rows"), *touched).first()["rows"]


def ingest_check(spark: SparkSession, root: str, names=None, prefix: str = "") -> DataFrame:
    """Per source: whether it was read in full, its row count, and an error message.

    Sources are checked concurrently; one failing source does not stop the others.
    """
    names = list(names or RAW_SCHEMAS)

    def check(name: str):
        try:
            rows = _full_read_count(read_raw(spark, root, name, prefix))
            return (name, True, rows, None)
        except Exception as exc:  # report, do not raise
            return (name, False, None, f"{type(exc).__name__}: {exc}"[:500])

    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        results = list(pool.map(check, names))
    schema = "table_name string, loaded boolean, rows bigint, error string"
    return spark.createDataFrame(results, schema)
