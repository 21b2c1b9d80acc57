"""Ten members with known orders and events, and the segment row each must get."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from buyerlens.params import sample_params
from buyerlens.plans.customer_360 import customer_360, engagement_side, order_side
from buyerlens.plans.insights import cltv_backtest, engagement_trend, purchase_attribution
from buyerlens.sources.tables import catalog_tables, tables_from_frames

AS_OF = dt.date(2024, 6, 30)

# profile, orders, price, first order, last order
ORDERS = [
    (1, 6, "200.00", "2023-07-01 12:00:00", "2024-06-30 12:00:00"),
    (2, 5, "180.00", "2023-12-31 12:00:00", "2024-05-16 12:00:00"),
    (3, 3, "100.00", "2024-03-22 12:00:00", "2024-06-20 12:00:00"),
    (4, 2, "10.00", "2024-05-01 12:00:00", "2024-06-25 12:00:00"),
    (5, 1, "15.00", "2024-01-02 12:00:00", "2024-01-02 12:00:00"),
    (6, 1, "80.00", "2024-06-29 13:00:00", "2024-06-29 13:00:00"),
    (7, 2, "125.25", "2024-04-01 12:00:00", "2024-05-31 12:00:00"),
    (8, 4, "50.00", "2023-06-30 12:00:00", "2024-05-01 12:00:00"),
]
# table, profile, events, value of the column that tells events apart, age in days
EVENTS = [
    ("community_post", 1, 4, "POST", 0), ("post_like", 2, 1, "POST", 91), ("push_out", 3, 4, "POST", 3),
    ("profile_activity", 4, 8, "MESSAGE_CLICKED", 30), ("post_like", 5, 1, "POST", 90), ("post_comment", 6, 1, "POST", 14),
    ("profile_activity", 6, 2, "VOUCHER_PURCHASED", 15), ("post_like", 7, 16, "POST", 31),
    ("profile_activity", 8, 3, "SHOPIFY_DISCOUNT_PURCHASED", 2), ("community_post", 8, 1, "SURVEY", 4),
    ("community_post", 10, 1, "POLL", -1),
]
KINDS = {"post_like": "external_type", "post_comment": "external_type", "push_out": "external_type",
         "profile_activity": "type", "community_post": "post_type", "post_asset": "asset_type", "wallet_transaction": "state"}

EXPECTED = {
    1: (0, 365, "Returning", "High", "High", "High", "VIP", 3600.00, 100, "Very High", "Champions"),
    2: (45, 182, "Inactive", "High", "High", "Medium", "VIP", 2707.42, 0, "Not Active", "High Value | Silent"),
    3: (10, 100, "Returning", "Medium", "Medium", "Medium", "Loyal", 3285.00, 66, "High", "Community Builders"),
    4: (5, 60, "Returning", "Medium", "Low", "Medium", "At Risk", 365.00, 67, "High", "Emotionally Engaged | Not Buying"),
    5: (180, 180, "Inactive", "Low", "Low", "Low", "At Risk", 9.12, 0, "Very Low", "Cold"),
    6: (0, 0, "New", "Low", "Medium", "High", "Loyal", 87600.00, 44, "Medium", "Loyal New (Medium)"),
    7: (30, 90, "Returning", "Medium", "Medium", "Medium", "Loyal", 3047.75, 24, "Low", "Loyal Returning (Low)"),
    8: (60, 366, "Inactive", "Medium", "Medium", "Low", "At Risk", 299.18, 82, "Very High", "At Risk Inactive (Very High)"),
}


@pytest.fixture(scope="module")
def frames(spark):
    noon = dt.datetime.combine(AS_OF, dt.time(12), dt.timezone.utc)
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    orders = [(100 * p + k, p, last if k == 0 else first, price, f"#{100 * p + k}", "USD", "paid", noon)
              for p, n, price, first, last in ORDERS for k in range(n)]
    made = {
        "shop_order": spark.createDataFrame(orders, "id bigint, profile_id bigint, processed_at string, current_total_price string, "
                                                    "order_number string, currency string, financial_status string, updated_at timestamp"),
        "member_profile": spark.createDataFrame(
            [(p, None, "a name", None, None, None, old, old) for p in (*range(1, 9), 10)],
            "id bigint, tenant_admin boolean, name string, email string, photo_asset_id bigint, referred_profile_id bigint, "
            "created_at timestamp, last_updated_at timestamp"),
        "contest_entry": spark.createDataFrame([(77,)], "id bigint"),
    }
    for table, column in KINDS.items():
        rows = [(p, noon - dt.timedelta(days=age), value, 77) for name, p, n, value, age in EVENTS if name == table for _ in range(n)]
        made[table] = spark.createDataFrame(rows, f"profile_id bigint, created_at timestamp, {column} string, external_id bigint")
    return made


def test_every_member_gets_the_expected_segment_row(frames):
    got = customer_360(tables_from_frames(frames), sample_params(as_of=AS_OF)).select(
        "profile_id", "recency_days", "lifespan", "audience_type", "f_tier", "m_tier", "r_tier", "macro_segment",
        "predicted_cltv", "ces_score", "engagement_level", "persona_overlay").collect()
    assert {row[0]: tuple(row[1:]) for row in got} == EXPECTED


def test_cuts_and_scores(frames):
    tables = tables_from_frames(frames)
    cuts = order_side(tables, sample_params(as_of=AS_OF)).cuts.quantile
    assert cuts == {"frequency_low": 1.75, "frequency_high": 4.25, "recency_low": 3.75, "recency_high": 48.75,
                    "revenue_low": 65.0, "revenue_high": 450.0}
    scores = {r[0]: tuple(r[1:]) for r in engagement_side(tables, sample_params(as_of=AS_OF)).collect()}
    assert scores[10] == (11, "Very Low") and 2 not in scores
    weights = sample_params().weights
    small = sample_params(as_of=AS_OF, weight_overrides={key: w / 32768 for key, w in weights.items()})
    assert {r[0]: tuple(r[1:]) for r in engagement_side(tables, small).collect()} == scores


def test_members_that_stop_are_cooling(frames):
    days = [AS_OF, dt.date(2024, 9, 15), dt.date(2024, 12, 31)]
    trend = engagement_trend(tables_from_frames(frames), sample_params(as_of=AS_OF), days)
    got = {(r["as_of"], r["profile_id"]): tuple(r)[2:] for r in trend.collect()}
    assert got[days[1], 7] == (24, 0, -24, True) and (days[2], 7) not in got
    assert got[days[1], 1] == (100, 100, 0, False) and got[days[2], 1] == (100, 0, -100, True)
    assert {day for day, _ in got} == set(days[1:])


def test_orders_are_credited_to_the_last_event_before_them(frames):
    got = {r["order_number"]: tuple(r)[3:] for r in
           purchase_attribution(tables_from_frames(frames), sample_params(as_of=AS_OF)).collect()}
    assert len(got) == 24
    assert got["#100"] == ("UGC", AS_OF)  # the same day
    assert got["#101"] == (None, None)  # events came later
    assert got["#200"] == ("Like", dt.date(2024, 3, 31))
    assert got["#600"] == ("Comment", dt.date(2024, 6, 16))  # as heavy as "Contest Comments", and first by name


def test_predictions_meet_later_revenue(frames):
    split, end = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2024, 2027))
    got = {r[0]: tuple(r)[1:] for r in cltv_backtest(tables_from_frames(frames), sample_params(), split, end).collect()}
    assert set(got) == {1, 2, 8}
    assert [got[p][1] for p in (1, 2, 8)] == [200.0, 180.0, 50.0]
    # Four orders of 180 on the last early day: a first-day buyer is valued at revenue x 365 x 3.
    assert got[2] == (788400.0, 180.0, 788220.0)


def test_tables_of_a_catalog_open_on_first_use(spark, frames):
    frames["shop_order"].createGlobalTempView("exported_orders")  # the only table there is
    tables = catalog_tables(spark, "global_temp", {"orders": "exported_orders"})
    assert tables.orders.count() == 24
    with pytest.raises(AnalysisException):
        tables.likes
