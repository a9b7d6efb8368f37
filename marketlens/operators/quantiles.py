"""Exact and approximate quantiles, quantile bins and median fills.

``exact_percentiles`` counts distinct values first (partial aggregation
collapses hot values) and ranks them by ``ranking.running_totals``, so no task
holds a whole column. Only the two order statistics around each requested position are
kept and interpolated linearly at position ``p * (n - 1)``, with the same
formula numpy uses (``a + (b - a) t``, or ``b - (b - a)(1 - t)`` for ``t >= 0.5``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.operators.ranking import running_totals


def quantile_name(col: str, p: float) -> str:
    return f"{col}__q{round(p * 1000):04d}"


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation between ``a`` and ``b`` at fraction ``t``, as numpy computes it."""
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def exact_percentiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """One row: the exact, linearly interpolated ``probs`` quantiles of each column in ``cols``.

    Columns are named by :func:`quantile_name`; a column without values gives
    nulls. The distinct values are checkpointed; the returned DataFrame reads them.
    """
    cols, probs = list(cols), list(probs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)
    ]))
    longform = df.select(pairs.alias("x")).select("x.k", "x.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = longform.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, [F.col("v").asc()], {"hi": F.col("n")}, ["k"]).withColumn("lo", F.col("hi") - F.col("n"))
    ranked = ranked.join(F.broadcast(ranked.groupBy("k").agg(F.max("hi").alias("total"))), "k")
    # Rank positions (0-based) each quantile needs: floor and ceil of p * (n - 1).
    targets = {}
    for j, p in enumerate(probs):
        pos = F.lit(p) * (F.col("total") - 1).cast("double")
        k0 = F.floor(pos).cast("long")
        k1 = F.ceil(pos).cast("long")
        targets[j] = (pos, k0, k1)
    hit = F.lit(False)
    for pos, k0, k1 in targets.values():
        hit = hit | ((F.col("lo") <= k0) & (k0 < F.col("hi"))) | ((F.col("lo") <= k1) & (k1 < F.col("hi")))
    aggs = [F.first("total").alias("total")]
    for j, (pos, k0, k1) in targets.items():
        aggs.append(F.max(F.when((F.col("lo") <= k0) & (k0 < F.col("hi")), F.col("v"))).alias(f"a{j}"))
        aggs.append(F.max(F.when((F.col("lo") <= k1) & (k1 < F.col("hi")), F.col("v"))).alias(f"b{j}"))
    picked = ranked.where(hit).groupBy("k").agg(*aggs)
    vals = []
    for j, p in enumerate(probs):
        pos = F.lit(p) * (F.col("total") - 1).cast("double")
        frac = pos - F.floor(pos)
        vals.append(lerp(F.col(f"a{j}"), F.col(f"b{j}"), frac).alias(f"q{j}"))
    per_col = picked.select("k", *vals)
    # Pivot to one row; columns without values stay null.
    out = [
        F.max(F.when(F.col("k") == i, F.col(f"q{j}"))).alias(quantile_name(c, p))
        for i, c in enumerate(cols) for j, p in enumerate(probs)
    ]
    return per_col.agg(*out)


def approx_percentiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row of approximate quantiles: each is a column value whose rank is within ``n / accuracy`` of exact."""
    aggs = []
    for c in cols:
        arr = F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)
        aggs.append(arr.alias(f"_{c}"))
    row = df.agg(*aggs)
    return row.select(*[
        F.col(f"_{c}")[j].alias(quantile_name(c, p)) for c in cols for j, p in enumerate(probs)
    ])


def bin_by_edges(value: Column, edges: list[Column]) -> Column:
    """1 plus the number of edges strictly below the value; null stays null.

    Equal values share a bin and the minimum is in bin 1; repeated edges leave a bin empty.
    """
    count = F.lit(0)
    for e in edges:
        count = count + F.when(e < value, 1).otherwise(0)
    return F.when(value.isNotNull(), count + 1).cast("int")


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` with the column's exact median of non-null values."""
    medians = exact_percentiles(df, cols, [0.5])
    filled = df.crossJoin(F.broadcast(medians))
    out = [
        F.coalesce(F.col(c).cast("double"), F.col(quantile_name(c, 0.5))).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ]
    return filled.select(*out)
