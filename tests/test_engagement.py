"""Engagement scaling: per-key ranges in one pass equal scaling each key on its own."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from buyerlens.operators.engagement import RAW_TYPE, scale_scores, scale_scores_by

from .compare import norm_rows, spark_rows


def test_scale_scores_by_key_matches_one_key_at_a_time(spark):
    d1, d2, d3 = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)
    # Made-up raw scores: d1 spread out, d2 all equal (degenerate), d3 a single profile.
    rows = [(d1, 1, "0"), (d1, 2, "10.5"), (d1, 3, "4.2"), (d1, 4, "8.4"),
            (d2, 1, "3"), (d2, 2, "3"), (d3, 7, "1.25")]
    raw = spark.createDataFrame([(d, p, Decimal(v)) for d, p, v in rows], f"as_of date, profile_id bigint, raw_score {RAW_TYPE}")
    ranges = {r["as_of"]: (r["lo"], r["hi"]) for r in
              raw.groupBy("as_of").agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).collect()}
    got = scale_scores_by(raw, "as_of", ranges)
    expected = []
    for day, (lo, hi) in ranges.items():
        one = scale_scores(raw.where(F.col("as_of") == day), lo, hi)
        expected += [(day, *r) for r in spark_rows(one)]
    assert norm_rows(spark_rows(got)) == norm_rows(expected)
    assert {r["engagement_level"] for r in got.where(F.col("as_of") == d2).collect()} == {"Very Low"}
