"""Validation stops a run early with an error naming the table and column or setting."""

import pytest
from pyspark.sql import functions as F

from buyerlens.params import DEFAULT_WEIGHTS, ParameterError, params_from_settings
from buyerlens.sources.tables import (SourceValidationError, load_raw_frames, read_table, tables_from_frames,
                                      validation_rows)


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = load_raw_frames(spark, folder)
    out["tenant_setting"] = read_table(spark, folder, "tenant_setting")
    return out


def test_given_tables_pass(frames):
    rows = validation_rows(frames)
    assert len(rows) == 34 and all(present and ok for _, _, present, ok in rows)


def test_missing_column_names_table_and_column(frames):
    broken = {**frames, "shop_order": frames["shop_order"].drop("processed_at")}
    with pytest.raises(SourceValidationError, match="shop_order.*processed_at"):
        tables_from_frames(broken)
    assert ("shop_order", "processed_at", False, False) in validation_rows(broken)


def test_unusable_type_names_table_and_column(frames):
    broken = {**frames, "member_profile": frames["member_profile"].withColumn("tenant_admin", F.lit("no"))}
    with pytest.raises(SourceValidationError, match="member_profile.*tenant_admin"):
        tables_from_frames(broken)
    assert ("member_profile", "tenant_admin", True, False) in validation_rows(broken)


def test_missing_required_setting_fails(frames):
    settings = frames["tenant_setting"].withColumn("vip_purchase_min", F.lit(None).cast("int"))
    with pytest.raises(ParameterError, match="vip_purchase_min"):
        params_from_settings(settings)


def test_latest_version_and_defaults(frames):
    settings = frames["tenant_setting"]
    params = params_from_settings(settings)
    row = settings.orderBy(F.col("version").desc()).first()
    assert params.version == row["version"]
    assert params.expected_lifespan_years == (row["expected_lifespan_years"] or 3)
    overrides = {w["key"]: w["weight"] for w in row["engagement_weights"] or []}
    assert set(params.weights) == set(DEFAULT_WEIGHTS)
    for key, default in DEFAULT_WEIGHTS.items():
        assert params.weight(key) == float(overrides.get(key, default))
