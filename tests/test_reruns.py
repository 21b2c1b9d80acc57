"""A run reads its tables afresh, and single rules with fixed expected values."""

import datetime as dt
import shutil
from decimal import Decimal

from buyerlens.functions.parsing import parse_order_time, parse_price
from buyerlens.operators.engagement import event_scores
from buyerlens.plans import jobs
from tests.compare import norm_rows, spark_rows


def test_second_run_sees_replaced_tables(spark, data_dir, tmp_path):
    for name in ("sf0.001", "sf0.01"):
        fresh = norm_rows(spark_rows(jobs.customer_360(spark, f"{data_dir}/{name}")))
        shutil.copytree(f"{data_dir}/{name}", tmp_path / "tables", dirs_exist_ok=True, copy_function=shutil.copyfile)
        spark.catalog.refreshByPath(str(tmp_path / "tables"))
        assert norm_rows(spark_rows(jobs.customer_360(spark, str(tmp_path / "tables")))) == fresh


def test_prices_are_exact_and_strict(spark):
    texts = ["100000000000000.00", "12.34567", "5\n", "12,50", "NaN", None, "-3.5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_price("t").alias("p"))
    assert [r.p for r in rows.orderBy("i").collect()] == [Decimal(x) for x in ("100000000000000", "12.34567", "0", "0", "0", "0", "-3.5")]


def test_order_time_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2024-02-29 10:00:00",), ("2024-02-29 10:00:00\n",)], "t string").select(parse_order_time("t").isNull().alias("bad"))
    assert sorted(r.bad for r in rows.collect()) == [False, True]


def test_scores_of_a_dominant_member(spark):
    """A member with nearly all events keeps one row per event, each with the count over the whole window."""
    day = dt.date(2026, 12, 30)
    events = spark.createDataFrame([(1, day, "Like", Decimal(2))] * 500 + [(2, day, "Like", Decimal(2))],
                                   "profile_id long, event_date date, event_name string, weight decimal(12,4)")
    rows = event_scores(events, dt.date(2026, 12, 31)).groupBy("profile_id", "event_frequency", "days_since").count().collect()
    assert sorted(map(tuple, rows)) == [(1, 500, 1, 500), (2, 1, 1, 1)]
