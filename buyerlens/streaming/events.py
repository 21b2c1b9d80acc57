"""Streaming engagement jobs: keep the event log, the scores and an archive of all activity current.

The activity tables arrive as file streams, one folder per table (files are taken in
arrival order). No watermark is set and no date is too old: an activity row that lands
days or years after it happened still counts, and exact copies count each time.

The streams keep activity as it happened: by member, day and event name, without weights,
ages or member checks, and comments with the id that they point to. Readers apply weights
and members as they stand on the day of reading, and match comments with the contest
entries known by then. So results stay right while the calendar, the tenant's weights and
the profiles change, and when an entry lands after its comment. The two profile-based
rules read the profile rows themselves and are computed on reading.

Both tables are laid out by event date, so a window reads its own dates alone. Neither
stream keeps state beyond its position, which lives in a checkpoint folder under the
job's root: a restart after a stop resumes after the last committed micro-batch, and rows
are neither lost nor repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefn import utc_date
from ..operators.engagement import engagement_scores
from ..operators.events import (CONTEST_COMMENT, EVENT_COLUMNS, FILTER, PROFILE_COMPLETE, REFERRAL, RULES, activity_events,
                                credited, eligible_profiles, event_log, event_log_output)
from ..params import SegmentParams
from ..sinks.batch_totals import BatchTotals
from ..sources.tables import PHYSICAL_NAMES, SourceTables, declared_table

# Logical names of the tables that arrive as streams.
ACTIVITY_SOURCES = ("likes", "comments", "shares", "activity", "assets", "posts", "wallet")
PROFILE_RULES = [rule.name for rule in RULES if rule.kind in (PROFILE_COMPLETE, REFERRAL)]
CONTEST_COMMENTS = next(rule.name for rule in RULES if rule.kind == CONTEST_COMMENT)
ENTRY = "Contest entry"  # marks rows that stand for a contest entry and not for an event

# ``entry_id`` is what a comment points to: an event only if there is such a contest entry.
ACTIVITY_SCHEMA = "profile_id bigint, event_date date, event_name string, entry_id bigint"
ACTIVITY_COLUMNS = ["profile_id", "event_date", "event_name", "entry_id"]


def activity_streams(spark: SparkSession, landing_root: str, schemas: Mapping[str, T.StructType],
                     names: Mapping[str, str] | None = None, max_files_per_trigger: int | None = None,
                     sources: Sequence[str] = ACTIVITY_SOURCES) -> dict[str, DataFrame]:
    """One file stream per activity table: ``{landing_root}/{physical name}``, keyed by logical name.

    Add ``contest_entries`` to the sources to have them archived too.
    """
    names = {**PHYSICAL_NAMES, **(names or {})}
    streams = {}
    for logical in sources:
        physical = names[logical]
        reader = spark.readStream.schema(schemas[physical])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams[logical] = declared_table(reader.parquet(f"{landing_root.rstrip('/')}/{physical}"),
                                          PHYSICAL_NAMES[logical])
    return streams


def with_streams(tables: SourceTables, streams: Mapping[str, DataFrame]) -> SourceTables:
    """The tables with the activity tables replaced by their (validated, projected) streams."""
    return tables.with_(**streams)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _activity(tables: SourceTables) -> DataFrame:
    """Activity of any date, with comments that may belong to a contest and, if they are streamed, contest entries."""
    nothing = lambda kind: F.lit(None).cast(kind)
    events = activity_events(tables, SegmentParams(), [rule for rule in RULES if rule.kind == FILTER], start=None)
    comments = tables.comments.where("created_at IS NOT NULL AND external_id IS NOT NULL")
    parts = [events.withColumn("entry_id", nothing("bigint")).select(*ACTIVITY_COLUMNS),
             comments.select("profile_id", utc_date(F.col("created_at"), tables.spark).alias("event_date"),
                             F.lit(CONTEST_COMMENTS).alias("event_name"), F.col("external_id").alias("entry_id"))]
    if tables.contest_entries.isStreaming:
        parts.append(tables.contest_entries.where("id IS NOT NULL").select(
            nothing("bigint").alias("profile_id"), nothing("date").alias("event_date"), F.lit(ENTRY).alias("event_name"), F.col("id").alias("entry_id")))
    return reduce(DataFrame.unionByName, parts)


def _matched(activity: DataFrame, entries: DataFrame) -> DataFrame:
    """Activity without the comments that point to no contest entry; one that points to several rows occurs as often."""
    contest = F.col("event_name") == CONTEST_COMMENTS
    ids = entries.select(F.col("id").alias("entry_id"))
    return activity.where(~contest).unionByName(activity.where(contest).join(ids, "entry_id")).drop("entry_id")


class EventLogStream:
    """An append-only table of activity events.

    Layout under ``root``: ``events/`` is the stream's Parquet file sink (its
    commit log makes every micro-batch land exactly once) and ``_checkpoint/``
    the stream's progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events_dir = f"{root.rstrip('/')}/events"
        self.checkpoint_dir = f"{root.rstrip('/')}/_checkpoint"

    def start(self, tables: SourceTables, available_now: bool = True) -> StreamingQuery:
        """Start the activity stream (tables hold the streams)."""
        writer = (_activity(tables).writeStream.format("parquet").outputMode("append").partitionBy("event_date")
                  .option("checkpointLocation", self.checkpoint_dir))
        return _trigger(writer, available_now).start(self.events_dir)

    def read(self, tables: SourceTables, params: SegmentParams) -> DataFrame:
        """The event log of the window that ends at the given date, from what has landed so far."""
        landed = self.spark.read.schema(ACTIVITY_SCHEMA).parquet(self.events_dir)
        events = credited(_matched(landed, tables.contest_entries), tables, params).select(*EVENT_COLUMNS)
        return event_log_output(events.unionByName(event_log(tables, params, PROFILE_RULES)))


class EngagementStream:
    """Counts of all activity, and the engagement scores and event archive that follow from them.

    Each micro-batch adds its own counts per member, day and event name, so a very active
    member costs few rows and nothing is kept in memory between batches.
    """

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 50):
        self.counts = BatchTotals(spark, f"{root.rstrip('/')}/counts", ACTIVITY_SCHEMA + ", n bigint", {"n": "sum"}, "event_date", merge_every)
        self.checkpoint_dir = f"{root.rstrip('/')}/_checkpoint"

    def start(self, tables: SourceTables, available_now: bool = True) -> StreamingQuery:
        """Start counting the activity streams (tables hold the streams)."""
        writer = (_activity(tables).withColumn("n", F.lit(1).cast("bigint")).writeStream
                  .option("checkpointLocation", self.checkpoint_dir).foreachBatch(self.counts.add))
        return _trigger(writer, available_now).start()

    def entries(self) -> DataFrame:
        """The contest entries that arrived on the stream, one row for each."""
        rows = self.counts.read().where((F.col("event_name") == ENTRY) & F.col("event_date").isNull())
        return rows.select(F.col("entry_id").alias("id"), F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("copy")).drop("copy")

    def scores(self, tables: SourceTables, params: SegmentParams) -> DataFrame:
        """ces_score and engagement_level of every scored profile at the given date."""
        counted = credited(_matched(self.counts.read(), tables.contest_entries), tables, params)
        events = event_log(tables, params, PROFILE_RULES, counted=True).unionByName(counted.select(*EVENT_COLUMNS, "n"))
        return engagement_scores(events, params.effective_as_of())

    def archive(self, tables: SourceTables) -> DataFrame:
        """How many events of each name every member has on each day, of all dates; filter on ``event_date`` to read some alone."""
        kept = self.counts.read().where("event_date IS NOT NULL")
        activity = _matched(kept, tables.contest_entries).join(eligible_profiles(tables.profiles), "profile_id")
        profiles = event_log(tables, SegmentParams(), PROFILE_RULES, all_dates=True, counted=True)
        key = ["event_date", "profile_id", "event_name"]
        return activity.select(*key, "n").unionByName(profiles.select(*key, "n")).groupBy(*key).agg(F.sum("n").alias("events"))
