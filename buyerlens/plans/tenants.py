"""Several tenants in one run, each with its own catalog schema, table names and settings.

The tenants' tables are read as one, with the tenant as a column that takes part in every
join and grouping. So fifty tenants take the same Spark jobs as two, and a small tenant
does not wait for the jobs of a large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.engagement import pair_scores
from ..operators.events import event_log
from ..operators.persona import merge_engagement, with_persona
from ..operators.rollup import order_groups
from ..params import SegmentParams
from ..session import stored
from ..sources.orders import clean_orders
from ..sources.tables import PHYSICAL_NAMES, SourceTables, catalog_tables
from .customer_360 import OUTPUT_COLUMNS
from .grouped import grouped_order_side, grouped_scores, settings_table, weight_table


@dataclass(frozen=True)
class Tenant:
    """Where a tenant's tables are registered; ``tables`` maps logical names to those that differ from the default."""

    name: str
    schema: str
    params: SegmentParams
    tables: dict[str, str] = field(default_factory=dict)


def joint_tables(spark: SparkSession, tenants: Sequence[Tenant]) -> SourceTables:
    """Every table of all tenants as one, led by the column ``tenant``.

    All tables are opened here, so one that cannot be read stops the run before anything is computed.
    """
    opened = [(tenant.name, catalog_tables(spark, tenant.schema, tenant.tables)) for tenant in tenants]

    def joint(logical: str) -> DataFrame:
        parts = [getattr(tables, logical).select(F.lit(name).alias("tenant"), "*") for name, tables in opened]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    return opened[0][1].with_(**{logical: joint(logical) for logical in PHYSICAL_NAMES if logical != "settings"})


def refresh_tenants(spark: SparkSession, tenants: Sequence[Tenant]) -> DataFrame:
    """The customer 360 rows of every tenant, led by its name.

    Clock, cuts and score range are each tenant's own, so a tenant gets the same rows as
    in a run by itself.
    """
    if not tenants:
        raise ValueError("no tenant to refresh")
    runs = {tenant.name: tenant.params for tenant in tenants}
    if len(runs) < len(tenants):
        raise ValueError("tenants need different names")
    tables = joint_tables(spark, tenants)
    settings = settings_table(spark, "tenant", runs, "string")

    earliest = min(params.window_start() for params in runs.values())
    events = (event_log(tables, tenants[0].params, start=earliest, counted=True, by=("tenant",))
              .join(settings.select("tenant", "as_of", "window_start"), "tenant").where("event_date >= window_start"))
    scores = grouped_scores(pair_scores(events, "as_of", ("tenant",)), weight_table(spark, "tenant", runs, "string"), "tenant")

    groups = stored(order_groups(clean_orders(tables.orders, keep=("tenant",)), "tenant"), "order-groups")
    buyers = grouped_order_side(groups, settings, "tenant")
    return with_persona(merge_engagement(buyers, scores, "tenant")).select("tenant", *OUTPUT_COLUMNS)
