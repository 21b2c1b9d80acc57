"""Segment transitions between two store versions equal a brute-force count."""

from collections import defaultdict
from decimal import Decimal

from buyerlens.plans.transitions import GONE, NEW, latest_transitions, segment_transitions
from buyerlens.sinks.store import SegmentStore

from .compare import norm_rows, spark_rows

SCHEMA = "profile_id bigint, macro_segment string, total_revenue double"
BEFORE = [(1, "VIP", 100.0), (2, "Loyal", 10.0), (3, "At Risk", 5.5), (4, "Loyal", 1.0), (None, "VIP", 9.0)]
AFTER = [(1, "Loyal", 120.25), (2, "Loyal", 10.0), (4, "VIP", 50.0), (5, "At Risk", 3.0), (None, "Loyal", 1.0)]


def brute_force(before, after):
    b = {r[0]: r for r in before if r[0] is not None}
    a = {r[0]: r for r in after if r[0] is not None}
    out = defaultdict(lambda: [0, Decimal(0)])
    for key in set(b) | set(a):
        src = b[key][1] if key in b else NEW
        dst = a[key][1] if key in a else GONE
        out[(src, dst)][0] += 1
        out[(src, dst)][1] += Decimal(str(a[key][2] if key in a else 0)) - Decimal(str(b[key][2] if key in b else 0))
    return norm_rows([(s, d, n, float(c)) for (s, d), (n, c) in out.items()])


def test_transitions_match_brute_force(spark):
    got = segment_transitions(spark.createDataFrame(BEFORE, SCHEMA), spark.createDataFrame(AFTER, SCHEMA))
    assert norm_rows(spark_rows(got)) == brute_force(BEFORE, AFTER)


def test_latest_transitions_read_the_last_two_versions(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path / "store"))
    assert latest_transitions(store).count() == 0
    store.overwrite(spark.createDataFrame(BEFORE, SCHEMA))
    assert latest_transitions(store).count() == 0
    store.replace_rows(spark.createDataFrame(AFTER, SCHEMA))
    # Keyed replace keeps buyer 3 (not in the batch) and both null-key rows.
    merged = [r for r in AFTER] + [BEFORE[2], BEFORE[4]]
    assert norm_rows(spark_rows(latest_transitions(store))) == brute_force(BEFORE, merged)
