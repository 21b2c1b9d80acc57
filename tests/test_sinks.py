"""Versioned folders, keyed replace, CSV export, publishing and the staged database replace."""

import datetime as dt
import tempfile
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from buyerlens.sinks.batch_totals import BatchTotals
from buyerlens.sinks.claims import _rename, put_once
from buyerlens.sinks.csv import CsvExport
from buyerlens.sinks.jdbc import jdbc_replace, replace_statements
from buyerlens.sinks.publish import publish
from buyerlens.sinks.store import SegmentStore, keyed_replace, to_stored_columns
from buyerlens.sinks.versions import VersionConflict, VersionedFolder

from .compare import norm_rows, spark_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-")


def rows(df):
    return norm_rows(spark_rows(df))


class Stop(RuntimeError):
    pass


def test_version_becomes_current_only_when_committed(spark, folder):
    versions = VersionedFolder(spark, f"{folder}/v")
    assert versions.current() is None
    first = versions.commit(lambda p: spark.range(3).write.parquet(p))
    assert versions.current() == (1, first)

    def broken(path):
        spark.range(2).write.parquet(path)
        raise Stop()

    with pytest.raises(Stop):
        versions.commit(broken)
    assert versions.current() == (1, first)
    second = versions.commit(lambda p: spark.range(5).write.parquet(p))
    assert versions.current() == (2, second)
    assert spark.read.parquet(first).count() == 3


def test_keyed_replace_semantics(spark):
    target = spark.createDataFrame(
        [(1, "a", 10), (1, "a2", 11), (2, "b", 20), (None, "n", 0), (3, "c", 30)],
        "profile_id bigint, name string, score int")
    batch = spark.createDataFrame([(1, "A"), (4, "D"), (None, "N")], "profile_id bigint, name string")
    out = keyed_replace(target, batch, ["profile_id"])
    # Both target rows of key 1 go; null keys never match; the batch lacks score, so it is null.
    assert rows(out.select("profile_id", "name", "score")) == norm_rows([
        (1, "A", None), (4, "D", None), (None, "N", None), (2, "b", 20), (None, "n", 0), (3, "c", 30)])
    # A batch without null keys is idempotent; a null-keyed batch row matches nothing, so it is inserted again.
    keyed = batch.where("profile_id IS NOT NULL")
    once = keyed_replace(target, keyed, ["profile_id"])
    twice = keyed_replace(once, keyed, ["profile_id"])
    assert rows(twice.select("profile_id", "name", "score")) == rows(once.select("profile_id", "name", "score"))
    assert keyed_replace(out, batch, ["profile_id"]).where("name = 'N'").count() == 2


def test_store_snapshots_and_stored_names(spark, folder):
    store = SegmentStore(spark, f"{folder}/store")
    seed = spark.createDataFrame([(1, 5), (2, 7)], "profile_id bigint, recency_days bigint")
    store.overwrite(to_stored_columns(seed))
    assert store.read().columns == ["profile_id", "recency"]
    before = store.versions.current()
    store.replace_rows(to_stored_columns(spark.createDataFrame([(2, 9), (3, 1)], "profile_id bigint, Recency_Days bigint")))
    assert rows(store.read()) == norm_rows([(1, 5), (2, 9), (3, 1)])
    # The earlier snapshot is untouched.
    assert rows(spark.read.parquet(before[1])) == norm_rows([(1, 5), (2, 7)])


def test_csv_round_trip_with_awkward_text(spark, folder):
    # Made-up text values chosen to need quoting.
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(1, 'say "hi", then', ts, 1.5), (2, "line\nbreak", None, None), (3, "", ts, 0.0), (4, None, ts, -2.25)],
        "profile_id bigint, persona_overlay string, last_purchase_date timestamp, aov double")
    export = CsvExport(spark, f"{folder}/csv")
    path = export.write(df)
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert text.startswith("profile_id,persona_overlay,last_purchase_date,aov")
    assert '"say ""hi"", then"' in text
    # In the file an empty string is "" and a null is an empty field; reading back gives null for both.
    assert '\n3,"",' in text and "\n4,," in text
    back = export.read("profile_id bigint, persona_overlay string, last_purchase_date timestamp, aov double")
    assert rows(back) == rows(df.withColumn("persona_overlay", F.expr("nullif(persona_overlay, '')")))
    export.write(df.where("profile_id = 1"))
    assert export.read("profile_id bigint, persona_overlay string, last_purchase_date timestamp, aov double").count() == 1


def test_publish_empty_batch_writes_nothing(spark, folder):
    store = SegmentStore(spark, f"{folder}/store")
    export = CsvExport(spark, f"{folder}/csv")
    empty = spark.createDataFrame([], "profile_id bigint, recency_days bigint")
    assert not publish(empty, store, export).written
    assert store.versions.current() is None and export.current_path() is None
    batch = spark.createDataFrame([(1, 3)], "profile_id bigint, recency_days bigint")
    result = publish(batch, store, export)
    assert result.written and store.read().columns == ["profile_id", "recency"]
    assert export.read("profile_id bigint, recency_days bigint").columns == ["profile_id", "recency_days"]


class FakeConnection:
    """Records statements; fails on a chosen statement prefix."""

    def __init__(self, fail_on=None):
        self.fail_on, self.log, self.committed = fail_on, [], []
        self.pending = []

    def execute(self, sql):
        if self.fail_on and sql.startswith(self.fail_on):
            raise RuntimeError("statement failed")
        self.pending.append(sql)

    def commit(self):
        self.committed.extend(self.pending)
        self.pending = []

    def rollback(self):
        self.pending = []

    def close(self):
        self.log.append("closed")


def test_jdbc_replace_runs_one_transaction(spark):
    batch = spark.createDataFrame([(1, 4)], "profile_id bigint, recency_days bigint")
    staged = {}
    conn = FakeConnection()
    stage = jdbc_replace(batch, "segments", lambda: conn, lambda df, t: staged.update({t: df.columns}))
    assert staged == {stage: ["profile_id", "recency"]}
    assert conn.committed == replace_statements("segments", stage, ["profile_id", "recency"], "profile_id")
    assert conn.log == ["closed"]


def test_jdbc_replace_failure_leaves_target(spark):
    batch = spark.createDataFrame([(1, 4)], "profile_id bigint, recency_days bigint")
    conn = FakeConnection(fail_on="INSERT")
    with pytest.raises(RuntimeError):
        jdbc_replace(batch, "segments", lambda: conn, lambda df, t: None)
    assert not any(s.startswith(("DELETE", "INSERT")) for s in conn.committed)
    assert [s for s in conn.committed if s.startswith("DROP TABLE segment_stage_")]


def test_batch_totals_count_every_batch_once(spark, folder):
    schema = "k bigint, name string, first int, total bigint"
    totals = BatchTotals(spark, f"{folder}/t", schema, {"first": "min", "total": "sum"}, merge_every=3)
    assert totals.read().count() == 0 and totals.last_batch() is None
    batches = [[(1, "a", 5, 1), (2, "a", 4, 5), (1, "a", 3, 1)], [(1, "a", 9, 2)], [], [(3, "b", 1, 7), (None, "a", 1, 6)], [(1, "b", 2, 9)]]
    expected = {}
    for i, batch in enumerate(batches):
        for attempt in range(2):  # processed again after a stop: the same rows under the same number
            totals.add(spark.createDataFrame(batch, schema), i)
        for k, name, first, n in batch:
            old = expected.get((k, name), (k, name, first, 0))
            expected[k, name] = (k, name, min(first, old[2]), old[3] + n)
        assert rows(totals.read()) == norm_rows(expected.values()), i
        assert totals.last_batch() == i
    # Three batches were merged; the next two are read beside them.
    assert [mark for _, _, mark in totals.merged.entries()] == [2]
    totals.add(spark.createDataFrame(batches[1], schema), 1)  # already merged
    assert rows(totals.read()) == norm_rows(expected.values())


def test_batch_totals_open_only_the_dates_asked_for(spark, folder):
    totals = BatchTotals(spark, f"{folder}/t", "day date, k bigint, n bigint", {"n": "sum"}, "day", merge_every=2)
    for i in range(3):
        totals.add(spark.range(40).selectExpr("date_add(date '2026-01-01', int(id % 10)) AS day", "id AS k", "1L AS n"), i)
    late = totals.read().where("day >= date '2026-01-09'")
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(day") == 2  # merged and single batches
    assert {r.day.day for r in late.collect()} == {9, 10} and late.agg(F.sum("n")).first()[0] == 24


def test_the_later_of_two_writers_fails(spark):
    store = SegmentStore(spark, tempfile.mkdtemp(prefix="run-") + "/store")
    store.overwrite(spark.createDataFrame([(1, "a")], "profile_id bigint, v string"))
    slow, quick = (spark.createDataFrame([(key, "b")], "profile_id bigint, v string") for key in (2, 3))

    def overtaken(path):
        store.replace_rows(quick)
        slow.write.parquet(path)

    with pytest.raises(VersionConflict):
        store.versions.commit(overtaken, after=1)
    assert sorted(map(tuple, store.read().collect())) == [(1, "a"), (3, "b")]


def test_of_writers_released_together_exactly_one_commits(spark, folder):
    versions = VersionedFolder(spark, f"{folder}/v")
    for after in range(20):
        together = threading.Barrier(3)

        def write(path):
            together.wait(60)

        def attempt(_):
            try:
                return versions.commit(write, after=after)
            except VersionConflict:
                return None

        with ThreadPoolExecutor(3) as pool:
            won = [path for path in pool.map(attempt, range(3)) if path]
        assert len(won) == 1 and versions.current() == (after + 1, won[0])


def test_concurrent_replaces_keep_the_rows_of_both(spark, folder):
    """Both writers read the same snapshot before either commits; the beaten one replaces its rows again."""
    schema = "profile_id bigint, v string"
    store = SegmentStore(spark, f"{folder}/store")
    store.overwrite(spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], schema))
    together = threading.Barrier(2)

    class Meeting(SegmentStore):
        met = False

        def read_version(self, path):
            if not self.met:
                self.met = True
                together.wait(60)
            return super().read_version(path)

    writers = [(Meeting(spark, f"{folder}/store"), spark.createDataFrame([(key, "new")], schema)) for key in (1, 4)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda w: w[0].replace_rows(w[1]), writers))
    assert sorted(map(tuple, store.read().collect())) == [(1, "new"), (2, "old"), (3, "old"), (4, "new")]
    assert [seq for seq, _ in store.versions.history()] == [1, 2, 3]


def test_a_replace_gives_up_after_the_given_attempts(spark, folder):
    schema = "profile_id bigint, v string"
    quick = SegmentStore(spark, f"{folder}/store")

    class Overtaken(SegmentStore):
        def read_version(self, path):
            quick.overwrite(spark.createDataFrame([(9, "x")], schema))
            return super().read_version(path)

    quick.overwrite(spark.createDataFrame([(1, "a")], schema))
    with pytest.raises(VersionConflict):
        Overtaken(spark, f"{folder}/store").replace_rows(spark.createDataFrame([(2, "b")], schema), attempts=2)
    assert [tuple(r) for r in quick.read().collect()] == [(9, "x")]


def test_a_claimed_name_is_never_replaced(spark, folder):
    assert put_once(spark, f"{folder}/a/draft", f"{folder}/log/1", "first")
    assert not put_once(spark, f"{folder}/b/draft", f"{folder}/log/1", "second")
    hadoop = spark._jvm.org.apache.hadoop.fs
    assert not _rename(spark, hadoop.Path(f"{folder}/b/draft"), hadoop.Path(f"{folder}/log/1"))
    assert _rename(spark, hadoop.Path(f"{folder}/b/draft"), hadoop.Path(f"{folder}/log/2"))
    assert [open(f"{folder}/log/{n}").read() for n in (1, 2)] == ["first", "second"]


def test_csv_keeps_padding(spark):
    export = CsvExport(spark, tempfile.mkdtemp(prefix="run-") + "/csv")
    export.write(spark.createDataFrame([("  padded  ",)], "v string"))
    assert export.read("v string").first()[0] == "  padded  "


def test_a_failed_staging_write_leaves_no_staging_table(spark):
    conn = FakeConnection()

    def fail(rows, table):
        raise IOError("the write stopped half-way")

    with pytest.raises(IOError):
        jdbc_replace(spark.createDataFrame([(1,)], "profile_id bigint"), "segments", lambda: conn, fail)
    assert [s for s in conn.committed if s.startswith("DROP TABLE segment_stage_")] and conn.log == ["closed"]
