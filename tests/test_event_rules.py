"""Every engagement rule on made-up rows: what makes an event, and what just does not."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from buyerlens.functions.labels import level_bound
from buyerlens.operators.engagement import sorted_scores
from buyerlens.operators.events import event_log
from buyerlens.params import sample_params
from buyerlens.sources.orders import clean_orders, typed_orders_output
from buyerlens.sources.tables import tables_from_frames

AS_OF = dt.date(2026, 12, 31)
FIRST = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)  # the first instant of the window
BEFORE = FIRST - dt.timedelta(microseconds=1)
MEMBER, UNMARKED, ADMIN, UNKNOWN = 1, 2, 3, 99

# Table, its columns, and per rule the values that make an event and those that do not.
RULES = {
    "Like": ("post_like", "external_type string", ["POST"], ["post", "COMMENT", None]),
    "Comment": ("post_comment", "external_type string, external_id bigint", [("POST", 5)], [("post", 5), ("COMMENT", 5)]),
    "Share": ("push_out", "external_type string", ["POST"], ["PROFILE", None]),
    "Contest Like": ("post_like", "external_type string", ["CONTEST"], ["contest", "COMMENT"]),
    "Contest Comments": ("post_comment", "external_type string, external_id bigint", [("COMMENT", 70)], [("COMMENT", 71), ("CONTEST", None)]),
    "Email click": ("profile_activity", "type string", ["MESSAGE_CLICKED", "MESSAGE_READ"], ["message_read", "MESSAGE_SENT", None]),
    "Scratch a card": ("profile_activity", "type string", ["SCRATCH_CARD_OPENED"], ["scratch_card_opened", "LOGIN"]),
    "Creator post": ("post_asset", "", [()], []),
    "Poll": ("community_post", "post_type string", ["POLL"], ["Poll", None]),
    "Survey": ("community_post", "post_type string", ["SURVEY"], ["Survey", "ANNOUNCEMENT"]),
    "Quiz": ("community_post", "post_type string", ["QUIZ"], ["Quiz", "ANNOUNCEMENT"]),
    "Contest participation": ("community_post", "post_type string", ["CONTEST"], ["contest", None]),
    "Redeem discount": ("profile_activity", "type string", ["VOUCHER_PURCHASED"], ["voucher_purchased"]),
    "Purchase from recommendation": ("profile_activity", "type string", ["SHOPIFY_DISCOUNT_PURCHASED"], ["PAGE_VIEW"]),
    "UGC": ("community_post", "post_type string", ["POST"], ["post", "ANNOUNCEMENT"]),
    "Redeem loyalty points": ("wallet_transaction", "state string", ["SUCCESS"], ["success", "PENDING", None]),
}
WEIGHTS = {"Like": 1, "Comment": 5, "Share": 6, "Contest Like": 4, "Contest Comments": 5, "Email click": 4, "Scratch a card": 5, "Creator post": 6,
           "Poll": 6, "Survey": 7, "Quiz": 7, "Contest participation": 7, "Redeem discount": 9, "Purchase from recommendation": 10, "UGC": 9,
           "Redeem loyalty points": 8}
COLUMNS = {table: columns for table, columns, _, _ in RULES.values()}
PROFILE = ("id bigint, tenant_admin boolean, name string, email string, photo_asset_id bigint, referred_profile_id bigint, "
           "created_at timestamp, last_updated_at timestamp")
PLAIN = [(MEMBER, False), (UNMARKED, None), (ADMIN, True)]


def tables_with(spark, profiles, **rows):
    """All tables, empty but for the given rows of (profile, time, further values)."""
    frames = {table: spark.createDataFrame(rows.get(table, []), f"profile_id bigint, created_at timestamp{', ' + own if own else ''}")
              for table, own in COLUMNS.items()}
    frames["member_profile"] = spark.createDataFrame(profiles, PROFILE)
    frames["contest_entry"] = spark.createDataFrame([(70,)], "id bigint")
    frames["shop_order"] = spark.createDataFrame([], "id bigint, profile_id bigint, processed_at string, current_total_price string")
    return tables_from_frames(frames)


def row(profile, time, value):
    return (profile, time, *(value if isinstance(value, tuple) else (value,)))


@pytest.mark.parametrize("name", RULES)
def test_activity_rules(spark, name):
    table, _, good, bad = RULES[name]
    late = dt.datetime(2027, 1, 3, 12, tzinfo=dt.timezone.utc)  # a client's clock may run ahead
    rows = [row(who, FIRST, value) for value in good for who in (MEMBER, UNMARKED, ADMIN, UNKNOWN, None)]
    rows += [row(MEMBER, when, good[0]) for when in (BEFORE, None, late, late)]
    rows += [row(MEMBER, FIRST, value) for value in bad]
    profiles = [(who, admin, None, None, None, None, BEFORE, None) for who, admin in PLAIN]
    params = sample_params(as_of=AS_OF)
    got = sorted(tuple(r) for r in event_log(tables_with(spark, profiles, **{table: rows}), params, [name]).collect())
    expected = [(who, FIRST.date(), name) for _ in good for who in (MEMBER, UNMARKED)] + 2 * [(MEMBER, late.date(), name)]
    assert [r[:3] for r in got] == sorted(expected)
    assert {float(r[3]) for r in got} == {WEIGHTS[name]}


def test_complete_profiles(spark):
    """A profile is complete with a name, an email and a photo; the last edit dates it."""
    profiles = [
        (1, False, "a", "a@example.org", 5, None, BEFORE, FIRST),
        (2, None, "", "", 5, None, BEFORE, FIRST),  # empty text is not missing
        (3, True, "a", "a@example.org", 5, None, FIRST, FIRST),
        (4, False, None, "a@example.org", 5, None, FIRST, FIRST),
        (5, False, "a", None, 5, None, FIRST, FIRST),
        (6, False, "a", "a@example.org", None, None, FIRST, FIRST),
        (7, False, "a", "a@example.org", 5, None, FIRST, BEFORE),
        (8, False, "a", "a@example.org", 5, None, FIRST, None),
    ]
    got = event_log(tables_with(spark, profiles), sample_params(as_of=AS_OF), ["Complete profile"]).collect()
    assert sorted(map(tuple, got)) == [(who, FIRST.date(), "Complete profile", 4) for who in (1, 2)]


def test_referrals(spark):
    """A member with a referral link counts on the day it signed up."""
    profiles = [(1, False, None, None, None, 50, FIRST, None), (2, None, None, None, None, 1, FIRST, BEFORE), (3, True, None, None, None, 1, FIRST, FIRST),
                (4, False, None, None, None, None, FIRST, FIRST), (5, False, None, None, None, 1, BEFORE, FIRST)]
    got = event_log(tables_with(spark, profiles), sample_params(as_of=AS_OF), ["Refer a friend"]).collect()
    assert sorted(map(tuple, got)) == [(who, FIRST.date(), "Refer a friend", 9) for who in (1, 2)]


def test_reported_range_of_each_level(spark):
    levels = ["Very High", "High", "Medium", "Low", "Very Low", "Not Active", "other", None]
    rows = spark.createDataFrame([(x,) for x in levels], "level string").select("level", level_bound("level", "min").alias("low"), level_bound("level", "max").alias("high"))
    assert [tuple(r)[1:] for r in rows.collect()] == [(81, 100), (61, 80), (41, 60), (21, 40), (1, 20), (0, 0), (None, None), (None, None)]


def test_scores_are_listed_from_high_to_low(spark):
    scores = spark.createDataFrame([(1, 5), (2, None), (4, 90), (3, 90), (5, 0)], "profile_id bigint, ces_score bigint").repartition(3)
    assert [r.profile_id for r in sorted_scores(scores).collect()] == [3, 4, 1, 5, 2]


def test_prices_of_any_size(spark):
    texts = ["1000000000000000000", "0.00000000004", "-" + "9" * 30, "12.34", "1" * 400, "1e5"]
    orders = spark.createDataFrame([(i, 1, None, t) for i, t in enumerate(texts)], "id bigint, profile_id bigint, processed_at string, current_total_price string")
    got = [r.current_total_price for r in typed_orders_output(clean_orders(orders, "double")).orderBy("id").collect()]
    assert got == [1e18, 4e-11, -float("9" * 30), 12.34, 0.0, 0.0]
    exact = clean_orders(orders.where("id in (0, 1, 3)")).agg(F.sum("current_total_price")).first()[0]
    assert exact == Decimal("1000000000000000012.340000000040")
