"""The eighteen engagement rules and the event log.

Every rule turns rows of one source table into events of one shape,
``(profile_id, event_date, event_name, weight)``, keeping rows on or after the
window start (no upper end unless asked) and crediting only non-admin members.

Plan shape: each activity table is scanned **once**; rules that share a table
test disjoint values of one discriminator column, so a single ``CASE`` labels
the row. The contest-comment rule can overlap the comment rule and is its own
branch (an inner join on the entry id, so repeated entries multiply events).
The profile join that drops admins and unknown profiles runs once, after the
union, not once per rule. The two profile-based rules read the profile row
itself. Window filters compare the raw timestamp with a UTC instant, so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions.timefn import utc_date, utc_midnight
from ..params import SegmentParams
from ..sources.tables import SourceTables

WEIGHT_TYPE = "decimal(20,12)"

FILTER, CONTEST_COMMENT, PROFILE_COMPLETE, REFERRAL = "filter", "contest_comment", "profile_complete", "referral"


@dataclass(frozen=True)
class EventRule:
    """One engagement rule: which rows of which table make which event."""

    name: str
    weight_key: str
    source: str
    column: str | None = None
    values: tuple[str, ...] = ()
    kind: str = FILTER
    time_column: str = "created_at"


# The eighteen rules: event name, weight key, source table and the exact
# (case-sensitive) discriminator values that select rows.
RULES: tuple[EventRule, ...] = (
    EventRule("Like", "like", "likes", "external_type", ("POST",)),
    EventRule("Comment", "comment", "comments", "external_type", ("POST",)),
    EventRule("Share", "share", "shares", "external_type", ("POST",)),
    EventRule("Complete profile", "profile_completion", "profiles", kind=PROFILE_COMPLETE, time_column="last_updated_at"),
    EventRule("Contest Like", "contest_like", "likes", "external_type", ("CONTEST",)),
    EventRule("Contest Comments", "contest_comment", "comments", kind=CONTEST_COMMENT),
    EventRule("Email click", "email_click", "activity", "type", ("MESSAGE_CLICKED", "MESSAGE_READ")),
    EventRule("Scratch a card", "scratch_card", "activity", "type", ("SCRATCH_CARD_OPENED",)),
    EventRule("Creator post", "creator_post", "assets"),
    EventRule("Poll", "poll", "posts", "post_type", ("POLL",)),
    EventRule("Survey", "survey", "posts", "post_type", ("SURVEY",)),
    EventRule("Quiz", "quiz", "posts", "post_type", ("QUIZ",)),
    EventRule("Contest participation", "contest_participation", "posts", "post_type", ("CONTEST",)),
    EventRule("Refer a friend", "refer_a_friend", "profiles", kind=REFERRAL),
    EventRule("Redeem discount", "redeem_discount", "activity", "type", ("VOUCHER_PURCHASED",)),
    EventRule("Purchase from recommendation", "purchase_recommendation", "activity", "type", ("SHOPIFY_DISCOUNT_PURCHASED",)),
    EventRule("UGC", "ugc", "posts", "post_type", ("POST",)),
    EventRule("Redeem loyalty points", "redeem_loyalty", "wallet", "state", ("SUCCESS",)),
)
RULES_BY_NAME = {rule.name: rule for rule in RULES}
EVENT_NAMES = tuple(rule.name for rule in RULES)
EVENT_COLUMNS = ["profile_id", "event_date", "event_name", "weight"]


def eligible_profiles(profiles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Profiles whose activity may score: tenant_admin false or null."""
    return profiles.where(~F.coalesce(F.col("tenant_admin"), F.lit(False))).select(F.col("id").alias("profile_id"), *by)


def _weight(params: SegmentParams, rule: EventRule):
    return F.lit(params.weight(rule.weight_key)).cast(WEIGHT_TYPE)


def _window(time_col: str, start: dt.datetime | None, end: dt.datetime | None):
    cond = F.col(time_col).isNotNull() if start is None else F.col(time_col) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(end))
    return cond


def _table_branch(df: DataFrame, rules: list[EventRule], params: SegmentParams,
                  start: dt.datetime | None, end: dt.datetime | None, by: tuple[str, ...] = ()) -> DataFrame:
    """One scan of a table, labelled by the rules that read it (their values are disjoint)."""
    spark = df.sparkSession
    cond = _window("created_at", start, end)
    if all(rule.column is not None for rule in rules):
        column = rules[0].column
        values = [v for rule in rules for v in rule.values]
        cond = cond & F.col(column).isin(*values)
        name = weight = None
        for rule in rules:
            test = F.col(column).isin(*rule.values)
            name = F.when(test, F.lit(rule.name)) if name is None else name.when(test, F.lit(rule.name))
            weight = F.when(test, _weight(params, rule)) if weight is None else weight.when(test, _weight(params, rule))
    else:
        (rule,) = rules
        name, weight = F.lit(rule.name), _weight(params, rule)
    return df.where(cond).select(
        F.col("profile_id"),
        utc_date(F.col("created_at"), spark).alias("event_date"),
        name.alias("event_name"),
        weight.alias("weight"),
        *by,
    )


def _contest_comment_branch(tables: SourceTables, rule: EventRule, params: SegmentParams,
                            start: dt.datetime | None, end: dt.datetime | None, by: tuple[str, ...] = ()) -> DataFrame:
    spark = tables.spark
    comments = tables.comments.where(_window("created_at", start, end) & F.col("external_id").isNotNull())
    entries = tables.contest_entries.select(F.col("id").alias("external_id"), *by).where(F.col("external_id").isNotNull())
    return (comments.join(entries, ["external_id", *by], "inner")
            .select(F.col("profile_id"),
                    utc_date(F.col("created_at"), spark).alias("event_date"),
                    F.lit(rule.name).alias("event_name"),
                    _weight(params, rule).alias("weight"), *by))


def _profile_branch(tables: SourceTables, rule: EventRule, params: SegmentParams,
                    start: dt.datetime | None, end: dt.datetime | None, by: tuple[str, ...] = ()) -> DataFrame:
    p = tables.profiles
    cond = _window(rule.time_column, start, end) & ~F.coalesce(F.col("tenant_admin"), F.lit(False))
    if rule.kind == PROFILE_COMPLETE:
        cond = cond & F.col("name").isNotNull() & F.col("email").isNotNull() & F.col("photo_asset_id").isNotNull()
    else:
        cond = cond & F.col("referred_profile_id").isNotNull()
    return p.where(cond).select(F.col("id").alias("profile_id"),
                                utc_date(F.col(rule.time_column), tables.spark).alias("event_date"),
                                F.lit(rule.name).alias("event_name"),
                                _weight(params, rule).alias("weight"), *by)


def window_bounds(params: SegmentParams, through: dt.date | None = None):
    """Window start instant and, for back-dated runs, the exclusive end instant."""
    start = utc_midnight(params.window_start())
    end = utc_midnight(through + dt.timedelta(days=1)) if through is not None else None
    return start, end


def activity_events(tables: SourceTables, params: SegmentParams, rules: list[EventRule],
                    start: dt.datetime | None, end: dt.datetime | None = None, by: tuple[str, ...] = ()) -> DataFrame | None:
    """Events of the rules that read activity tables, of members and non-members alike; None without such a rule.

    Without ``start``, events of every date that has one.
    """
    by_source: dict[str, list[EventRule]] = {}
    for rule in rules:
        if rule.kind == FILTER:
            by_source.setdefault(rule.source, []).append(rule)
    branches = [_table_branch(getattr(tables, source), group, params, start, end, by) for source, group in by_source.items()]
    branches += [_contest_comment_branch(tables, rule, params, start, end, by) for rule in rules if rule.kind == CONTEST_COMMENT]
    return reduce(DataFrame.unionByName, branches) if branches else None


def credited(activity: DataFrame, tables: SourceTables, params: SegmentParams) -> DataFrame:
    """Activity kept from earlier runs, as events of today: its window, weights and members are the current ones."""
    weights = F.create_map(*[part for rule in RULES for part in (F.lit(rule.name), _weight(params, rule))])
    return (activity.where(F.col("event_date") >= F.lit(params.window_start()))
            .join(eligible_profiles(tables.profiles), "profile_id", "inner")
            .withColumn("weight", F.element_at(weights, F.col("event_name"))))


def event_log(tables: SourceTables, params: SegmentParams, rule_names: list[str] | None = None,
              through: dt.date | None = None, start: dt.date | None = None, counted: bool = False,
              by: tuple[str, ...] = (), all_dates: bool = False) -> DataFrame:
    """All events of the selected rules in the window, every row kept (a UNION ALL).

    ``through`` drops events dated after that day (for back-dated runs);
    ``start`` widens the window start (for multi-date runs), and ``all_dates``
    lifts it.

    ``counted`` returns the same multiset as rows ``(..., n)`` of identical
    events with their count, aggregated (map-side first) *before* the profile
    join. Scoring needs only these counts, and a member holding a third of all
    activity then reaches the join as at most one row per day and event name.

    ``by`` names columns that all tables share, such as a tenant: rows only meet
    within them, and the events keep them.
    """
    selected = [RULES_BY_NAME[n] for n in rule_names] if rule_names is not None else list(RULES)
    start_ts, end_ts = window_bounds(params, through)
    if start is not None or all_dates:
        start_ts = None if all_dates else utc_midnight(start)
    columns = [*EVENT_COLUMNS, *by] + (["n"] if counted else [])
    parts: list[DataFrame] = []
    activity = activity_events(tables, params, selected, start_ts, end_ts, by)
    if activity is not None:
        if counted:
            activity = activity.groupBy(*EVENT_COLUMNS, *by).agg(F.count(F.lit(1)).alias("n"))
        eligible = eligible_profiles(tables.profiles, by)
        parts.append(activity.join(eligible, ["profile_id", *by], "inner").select(*columns))
    for rule in selected:
        if rule.kind in (PROFILE_COMPLETE, REFERRAL):
            branch = _profile_branch(tables, rule, params, start_ts, end_ts, by)
            parts.append(branch.withColumn("n", F.lit(1).cast("bigint")) if counted else branch)
    if not parts:
        schema = f"profile_id bigint, event_date date, event_name string, weight {WEIGHT_TYPE}"
        return tables.spark.createDataFrame([], schema + (", n bigint" if counted else ""))
    return reduce(DataFrame.unionByName, parts)


def event_log_output(events: DataFrame) -> DataFrame:
    """The event log as reported: the weight as ``base_weight`` double."""
    return events.select("profile_id", "event_date", "event_name", F.col("weight").cast("double").alias("base_weight"))
