"""Column functions on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import (
    day_name,
    floor_days,
    month_text,
    parse_timestamp,
    percent_r2,
    ratio_r2,
    rounded_mean_money,
    title_case,
)
from marketlens.plans.features import late_flag


def test_parse_timestamp_accepts_only_real_times(spark):
    texts = [
        ("2018-01-05 10:11:12", dt.datetime(2018, 1, 5, 10, 11, 12)),
        ("2018-01-05", dt.datetime(2018, 1, 5)),
        ("2020-02-29 00:00:00", dt.datetime(2020, 2, 29)),
        ("2018-02-30 10:00:00", None), ("2017-13-01 00:00:00", None), ("0000-00-00 00:00:00", None),
        ("31/12/2017 10:00", None), ("NaT", None), ("N/A", None), ("not available", None), ("", None),
        ("2018-01-05T10:11:12", None), (" 2018-01-05 10:11:12", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [e for _, e in texts]


def test_parsed_text_round_trips(spark):
    df = spark.createDataFrame([("2017-03-04 05:06:07",), ("1999-12-31 23:59:59",)], "s string")
    back = df.select(F.date_format(parse_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("b"), "s").collect()
    assert all(r["b"] == r["s"] for r in back)


def test_title_case_after_any_non_letter(spark):
    cases = [
        ("santa barbara d'oeste", "Santa Barbara D'Oeste"), ("mogi-guacu", "Mogi-Guacu"),
        ("SÃO paulo", "São Paulo"), ("serra d'oeste", "Serra D'Oeste"), ("  x  y ", "  X  Y "),
        ("2nd avenue", "2Nd Avenue"), ("", ""), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(title_case(F.col("c"))).collect()]
    assert got == [e for _, e in cases]
    again = spark.createDataFrame([(g,) for g in got], "c string").select(title_case(F.col("c"))).collect()
    assert [r[0] for r in again] == got


def test_floor_days_and_late_flag(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 2, 1)),
        (dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 1, 23, 0, 1)),
        (dt.datetime(2020, 1, 1), None, dt.datetime(2020, 1, 1)),
        (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 3, 0, 0, 1), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, est timestamp_ntz")
    got = df.select(floor_days(F.col("a"), F.col("b")).alias("d"), late_flag(F.col("b"), F.col("est")).alias("l")).collect()
    assert [(r.d, r.l) for r in got] == [(0, 0), (-1, 0), (None, 0), (2, 0)]
    one_second = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 1), dt.datetime(2020, 1, 1))],
                                       "b timestamp_ntz, est timestamp_ntz")
    assert one_second.select(late_flag(F.col("b"), F.col("est"))).first()[0] == 1


def test_weekday_names_and_month_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12),), (None,)], "t timestamp_ntz")
    got = df.select(F.weekday("t").alias("w"), day_name(F.weekday("t")).alias("n"), month_text(F.col("t")).alias("m")).collect()
    assert (got[0].w, got[0].n, got[0].m) == (0, "Monday", "2024-01")
    assert (got[1].w, got[1].n, got[1].m) == (None, None, None)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000, 10001, 2, 3, 7)], "a long, b long, c long, n long, part long, whole long")
    r = df.select(
        ratio_r2(F.col("a"), F.col("b")).alias("x"),          # 1.005 -> 1.01
        rounded_mean_money(F.col("c"), F.col("n")).alias("y"),  # 50.005 -> 50.01
        percent_r2(F.col("part"), F.col("whole")).alias("z"),  # 42.857... -> 42.86
        ratio_r2(F.col("a"), F.lit(0)).alias("none"),
    ).first()
    assert (r.x, r.y, r.z, r.none) == (1.01, 50.01, 42.86, None)
