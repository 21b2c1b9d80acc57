"""Orders are credited to the last click within the limit, across hours and days."""

import random

from buyerlens.plans import campaigns
from buyerlens.plans.campaigns import DAY, HOUR, credited_orders

CLICKS = "profile_id bigint, at bigint, id bigint, campaign string"
ORDERS = "profile_id bigint, at bigint, price int"


def test_credit_goes_to_the_last_click(spark):
    clicks = [(1, 5 * HOUR, 1, "early"), (1, 6 * HOUR, 2, "tie"), (1, 6 * HOUR, 3, "tie, later id"), (2, 0, 4, "old")]
    orders = [(1, 6 * HOUR, 1), (1, 5 * HOUR + 1, 2), (1, 5 * HOUR - 1, 3), (2, 30 * DAY, 4), (2, 30 * DAY + 1, 5), (3, 9, 6)]
    found = credited_orders(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(orders, ORDERS), 30)
    assert {r["price"]: r["campaign"] for r in found.collect()} == {1: "tie, later id", 2: "early", 4: "old"}


def test_credit_equals_brute_force(spark):
    rng = random.Random(5)
    clicks = [(rng.randrange(4), rng.randrange(90 * 24) * HOUR // 2, n, f"c{n % 7}") for n in range(150)]
    orders = [(rng.randrange(5), rng.randrange(90 * 24) * HOUR // 2, n) for n in range(400)]
    expected = {}
    for buyer, at, n in orders:
        before = [c[1:] for c in clicks if c[0] == buyer and c[1] <= at]
        if before and at - max(before)[0] <= 3 * DAY:
            expected[n] = max(before)[2]
    found = credited_orders(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(orders, ORDERS), 3)
    assert {r["price"]: r["campaign"] for r in found.collect()} == expected


def test_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(campaigns, "TASK_ROWS", 10)
    clicks = [(n, 0, n, f"c{n}") for n in range(200)]
    orders = [(n, 2 * HOUR, n) for n in range(200)]
    found = credited_orders(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(orders, ORDERS), 3)
    assert found.rdd.getNumPartitions() >= 40
    assert {r["price"]: r["campaign"] for r in found.collect()} == {n: f"c{n}" for n in range(200)}
