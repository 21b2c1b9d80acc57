"""The scheduled segment refresh.

Read the tables (validated, declared columns), resolve the tenant parameters
from the latest settings version, compute the customer 360 rows and publish
them by keyed replace into the segment store and as CSV. With no orders at
all, the result is empty with the full schema and nothing is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..params import SegmentParams, params_from_settings
from ..sinks.batch_totals import BatchTotals
from ..sinks.csv import CsvExport
from ..sinks.order_totals import add_new_orders
from ..sinks.publish import PublishResult, publish
from ..sinks.store import SegmentStore
from ..sources.tables import SourceTables
from .customer_360 import customer_360, empty_customer_360


@dataclass
class RefreshResult:
    rows: DataFrame
    published: PublishResult
    params: SegmentParams


def resolve_params(tables: SourceTables, params: SegmentParams | None, as_of: dt.date | None) -> SegmentParams:
    if params is not None:
        return params if as_of is None else params.with_(as_of=as_of)
    if tables.settings is None:
        raise ValueError("no parameters given and no settings table to resolve them from")
    return params_from_settings(tables.settings, as_of=as_of)


def segment_refresh(tables: SourceTables, store: SegmentStore, csv: CsvExport | None,
                    params: SegmentParams | None = None, as_of: dt.date | None = None,
                    totals: BatchTotals | None = None) -> RefreshResult:
    """One refresh run; returns the published batch (or the empty result).

    With ``totals`` (see ``sinks.order_totals``), which last from run to run, a run reads only
    the orders loaded since the one before.
    """
    resolved = resolve_params(tables, params, as_of)
    if tables.orders.isEmpty():
        return RefreshResult(empty_customer_360(tables.spark), PublishResult(False), resolved)
    if totals is not None:
        add_new_orders(totals, tables.orders)
    kept = None if totals is None else totals.read()
    published = publish(customer_360(tables, resolved, kept), store, csv)
    return RefreshResult(published.rows, published, resolved)
