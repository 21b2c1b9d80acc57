"""Tenants refreshed together get the rows that each gets alone."""

import datetime as dt
import uuid

import pytest

from buyerlens.params import sample_params
from buyerlens.plans.customer_360 import customer_360
from buyerlens.plans.tenants import Tenant, refresh_tenants
from buyerlens.sources.tables import PHYSICAL_NAMES, load_tables, read_table

from .jobs_run import jobs_of


def test_tenants_are_independent(spark, data_dir):
    folder, prefix = f"{data_dir}/sf0.001", f"t{uuid.uuid4().hex[:8]}_"
    names = {logical: prefix + physical for logical, physical in PHYSICAL_NAMES.items()}
    for logical, physical in PHYSICAL_NAMES.items():
        read_table(spark, folder, physical).createOrReplaceGlobalTempView(names[logical])
    early = load_tables(spark, folder).orders.where("processed_at < '2025'")
    early.createOrReplaceGlobalTempView(prefix + "early")
    params = sample_params()
    tenants = [Tenant("a", "global_temp", params, names), Tenant("b", "global_temp", params, {**names, "orders": prefix + "early"})]
    rows = refresh_tenants(spark, tenants).collect()
    for name, tables in (("a", load_tables(spark, folder)), ("b", load_tables(spark, folder).with_(orders=early))):
        assert {tuple(r)[1:] for r in rows if r.tenant == name} == {tuple(r) for r in customer_360(tables, params).collect()}


def test_clocks_windows_and_settings_are_each_tenants_own(spark, data_dir):
    folder, prefix = f"{data_dir}/sf0.001", f"t{uuid.uuid4().hex[:8]}_"
    names = {logical: prefix + physical for logical, physical in PHYSICAL_NAMES.items()}
    for logical, physical in PHYSICAL_NAMES.items():
        read_table(spark, folder, physical).createOrReplaceGlobalTempView(names[logical])
    runs = {
        "plain": sample_params(),
        "strict": sample_params(expected_cycle_days=180, vip_purchase_min=2, bottom_percentile=0.1, top_percentile=0.9, expected_lifespan_years=5,
                                revenue_high_override=500.0, weight_overrides={"like": 3, "share": 0}, as_of=dt.date(2026, 11, 30), window_days=30),
        "pinned": sample_params(revenue_low_override=10.0, analysis_ts=dt.datetime(2027, 3, 1, tzinfo=dt.timezone.utc)),
    }
    rows = refresh_tenants(spark, [Tenant(name, "global_temp", params, names) for name, params in runs.items()]).collect()
    for name, params in runs.items():
        assert {tuple(r)[1:] for r in rows if r.tenant == name} == {tuple(r) for r in customer_360(load_tables(spark, folder), params).collect()}


def test_more_tenants_take_no_more_jobs(spark, data_dir):
    folder, prefix = f"{data_dir}/sf0.001", f"t{uuid.uuid4().hex[:8]}_"
    names = {logical: prefix + physical for logical, physical in PHYSICAL_NAMES.items()}
    for logical, physical in PHYSICAL_NAMES.items():
        read_table(spark, folder, physical).createOrReplaceGlobalTempView(names[logical])

    def run(count):
        tenants = [Tenant(f"t{i}", "global_temp", sample_params(), names) for i in range(count)]
        return jobs_of(spark, lambda: refresh_tenants(spark, tenants).collect())
    assert run(12) <= run(2)


def test_a_missing_table_stops_the_run(spark):
    with pytest.raises(Exception, match="no_such_schema"):
        refresh_tenants(spark, [Tenant("a", "no_such_schema", sample_params())])
