"""Streaming jobs end equal to their batch counterparts, across a restart."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from buyerlens.operators.events import event_log, event_log_output
from buyerlens.operators.engagement import engagement_scores
from buyerlens.operators.rollup import order_groups
from buyerlens.params import sample_params
from buyerlens.sources.orders import clean_orders, typed_orders_output
from buyerlens.sources.tables import PHYSICAL_NAMES, declared_table, load_tables, read_table, tables_from_frames
from buyerlens.streaming.events import ACTIVITY_SOURCES, EngagementStream, EventLogStream, activity_streams, with_streams
from buyerlens.streaming.orders import ingest_orders, landed_orders, maintain_rollup, rollup_table

from .compare import norm_rows, spark_rows

ORDER_SCHEMA = "id bigint, profile_id bigint, processed_at string, current_total_price string, ingested_at timestamp"
T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)

# Made-up order rows: copies, a late row, an unreadable time and price, a null buyer and a null id.
FIRST = [
    (1, 10, "2026-10-01T10:00:00Z", "12.50", T0),
    (1, 10, "2026-10-01T10:00:00Z", "12.50", T0),
    (2, 11, "not a time", "abc", T0),
    (3, None, "2026-10-03T08:00:00Z", "7", T0),
]
SECOND = [
    (4, 10, "2026-09-01T00:00:00Z", "100.01", T0 + dt.timedelta(days=30)),
    (None, 12, "2026-10-05T00:00:00Z", "1", T0 + dt.timedelta(days=30)),
]


def rows(df):
    return norm_rows(spark_rows(df))


def test_order_streams_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing, sink = f"{root}/landing", f"{root}/landed"
    store = f"{root}/rollup"
    first = spark.createDataFrame(FIRST, ORDER_SCHEMA)
    second = spark.createDataFrame(SECOND, ORDER_SCHEMA)
    first.write.parquet(landing)

    def run():
        ingest_orders(spark, landing, first.schema, sink, f"{root}/cp-ingest", max_files_per_trigger=1).awaitTermination()
        maintain_rollup(spark, landing, first.schema, store, f"{root}/cp-rollup", max_files_per_trigger=1).awaitTermination()

    run()
    second.write.mode("append").parquet(landing)
    run()
    run()  # nothing new: nothing changes

    every = first.unionByName(second)
    assert rows(landed_orders(spark, sink)) == rows(typed_orders_output(clean_orders(every)))
    expected = (order_groups(clean_orders(every)).where("profile_id IS NOT NULL")
                .withColumn("total_revenue", F.col("revenue_exact").cast("double"))
                .select("profile_id", "first_purchase_date", "last_purchase_date", "frequency", "total_revenue"))
    assert rows(rollup_table(spark, store)) == rows(expected)


STREAMED = [PHYSICAL_NAMES[n] for n in ("likes", "comments", "shares", "activity", "assets", "posts", "wallet")]


def test_event_streams_follow_the_calendar(spark, data_dir):
    """Started in November and restarted at the end of December with new weights, both equal that day's batch results."""
    folder = f"{data_dir}/odd"
    tables = load_tables(spark, folder)
    raw = {name: read_table(spark, folder, name) for name in PHYSICAL_NAMES.values()}
    schemas = {name: frame.schema for name, frame in raw.items()}
    split = raw["post_like"].agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    split_ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=split)
    root = tempfile.mkdtemp(prefix="run-")
    landing = f"{root}/landing"
    log_job, score_job = EventLogStream(spark, f"{root}/log"), EngagementStream(spark, f"{root}/scores")

    def run():
        streams = with_streams(tables, activity_streams(spark, landing, schemas, max_files_per_trigger=2))
        log_job.start(streams).awaitTermination()
        score_job.start(streams).awaitTermination()

    def compare(now, params):
        assert rows(log_job.read(now, params)) == rows(event_log_output(event_log(now, params)))
        assert rows(score_job.scores(now, params)) == rows(engagement_scores(event_log(now, params), params.effective_as_of()))

    # First arrival: rows ingested before the split; then the rest, late rows included.
    early = F.col("ingested_at") < F.lit(split_ts)
    for name in STREAMED:
        raw[name].where(early).write.mode("append").parquet(f"{landing}/{name}")
    run()
    arrived = tables.with_(**{name: declared_table(spark.read.schema(schemas[PHYSICAL_NAMES[name]]).parquet(f"{landing}/{PHYSICAL_NAMES[name]}"), PHYSICAL_NAMES[name])
                              for name in ACTIVITY_SOURCES})
    compare(arrived, sample_params(as_of=dt.date(2026, 11, 15)))
    for name in STREAMED:
        raw[name].where(~early | early.isNull()).write.mode("append").parquet(f"{landing}/{name}")
    params = sample_params(as_of=dt.date(2026, 12, 31), weight_overrides={"like": 3})
    run()

    compare(tables, params)
    # A longer window finds the activity that was too old for the first one when it arrived.
    compare(tables, params.with_(window_days=700))
    # Contest entries are matched on reading, so one that lands after its comment still makes an event.
    entries = tables.contest_entries
    compare(tables.with_(contest_entries=entries.where("id % 2 = 0")), params)

    every = event_log(tables, params, all_dates=True).groupBy("event_date", "profile_id", "event_name").count()
    assert rows(score_job.archive(tables)) == rows(every)
    assert not Path(score_job.checkpoint_dir, "state").exists()  # nothing but the position is kept


def test_the_event_log_opens_only_dates_in_the_window(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    tables = load_tables(spark, folder)
    schemas = {name: read_table(spark, folder, name).schema for name in STREAMED}
    for name in STREAMED:
        read_table(spark, folder, name).write.parquet(f"{tmp_path}/landing/{name}")
    job = EventLogStream(spark, f"{tmp_path}/log")
    job.start(with_streams(tables, activity_streams(spark, f"{tmp_path}/landing", schemas))).awaitTermination()
    for old in Path(job.events_dir).glob("event_date=2025-*/*.parquet"):
        old.write_bytes(b"not a Parquet file")  # would fail if it were opened
    assert rows(job.read(tables, sample_params())) == rows(event_log_output(event_log(tables, sample_params())))


def test_contest_entries_may_arrive_as_a_stream(spark, tmp_path):
    """Made-up rows: the entry lands twice, and after the comments that point to it."""
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    schemas = {"post_comment": "profile_id bigint, created_at timestamp, external_type string, external_id bigint", "contest_entry": "id bigint",
               "post_like": "profile_id bigint, created_at timestamp, external_type string", "push_out": "profile_id bigint, created_at timestamp, external_type string",
               "profile_activity": "profile_id bigint, created_at timestamp, type string", "post_asset": "profile_id bigint, created_at timestamp",
               "community_post": "profile_id bigint, created_at timestamp, post_type string", "wallet_transaction": "profile_id bigint, created_at timestamp, state string",
               "member_profile": "id bigint, tenant_admin boolean, name string, email string, photo_asset_id bigint, referred_profile_id bigint, created_at timestamp, "
                                 "last_updated_at timestamp", "shop_order": "id bigint, profile_id bigint, processed_at string, current_total_price string"}
    frames = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    frames["member_profile"] = spark.createDataFrame([(1, None, None, None, None, None, day, day), (2, True, None, None, None, None, day, day)], schemas["member_profile"])
    frames["post_comment"] = spark.createDataFrame([(1, day, "POST", 7), (1, day, "CONTEST", 8), (2, day, "POST", 7), (1, day, "POST", None)], schemas["post_comment"])
    tables = tables_from_frames(frames)
    streamed = {name: frame.schema for name, frame in frames.items() if name not in ("member_profile", "shop_order")}
    sources = (*ACTIVITY_SOURCES, "contest_entries")
    for name in streamed:
        frames[name].write.parquet(f"{tmp_path}/{name}")
    job = EngagementStream(spark, f"{tmp_path}/job")

    def archive():
        job.start(with_streams(tables, activity_streams(spark, str(tmp_path), streamed, sources=sources))).awaitTermination()
        return {(r.profile_id, r.event_name): r.events for r in job.archive(tables.with_(contest_entries=job.entries())).collect()}

    assert archive() == {(1, "Comment"): 2}
    spark.createDataFrame([(7,), (7,), (9,)], "id bigint").write.mode("append").parquet(f"{tmp_path}/contest_entry")
    assert archive() == {(1, "Comment"): 2, (1, "Contest Comments"): 2}
