"""Tenant parameters of a segmentation run.

Parameters are plain, typed Python values that enter Spark plans as literals.
They are resolved either from arguments or from the latest row of a
settings table (``tenant_setting``), which is a configuration table of a
handful of rows and is therefore read to the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field, replace
from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

# Default weight of each engagement rule key, in rule order.
DEFAULT_WEIGHTS: dict[str, float] = {
    "like": 1,
    "comment": 5,
    "share": 6,
    "profile_completion": 4,
    "contest_like": 4,
    "contest_comment": 5,
    "email_click": 4,
    "scratch_card": 5,
    "creator_post": 6,
    "poll": 6,
    "survey": 7,
    "quiz": 7,
    "contest_participation": 7,
    "refer_a_friend": 9,
    "redeem_discount": 9,
    "purchase_recommendation": 10,
    "ugc": 9,
    "redeem_loyalty": 8,
}

DEFAULT_LIFESPAN_YEARS = 3
DEFAULT_WINDOW_DAYS = 90


class ParameterError(ValueError):
    """A required tenant setting is missing or invalid."""


def _clean_override(value):
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


@dataclass(frozen=True)
class SegmentParams:
    """Everything that steers one segmentation run.

    ``as_of`` is the engagement clock (the rolling window ends there);
    ``analysis_ts`` optionally pins the order-side clock, which otherwise is
    the latest order time.
    """

    expected_cycle_days: int = 30
    bottom_percentile: float = 0.25
    top_percentile: float = 0.75
    vip_purchase_min: int = 5
    expected_lifespan_years: int = DEFAULT_LIFESPAN_YEARS
    revenue_high_override: float | None = None
    revenue_low_override: float | None = None
    weight_overrides: Mapping[str, float] = field(default_factory=dict)
    as_of: dt.date | None = None
    window_days: int = DEFAULT_WINDOW_DAYS
    analysis_ts: dt.datetime | None = None
    tenant_id: str | None = None
    version: int | None = None

    def __post_init__(self):
        for name in ("expected_cycle_days", "bottom_percentile", "top_percentile", "vip_purchase_min"):
            if getattr(self, name) is None:
                raise ParameterError(f"required setting {name} is missing")
        if not 0.0 <= self.bottom_percentile <= 1.0 or not 0.0 <= self.top_percentile <= 1.0:
            raise ParameterError("percentiles must lie between 0 and 1")
        if self.window_days is None or self.window_days < 0:
            raise ParameterError("window_days must be a non-negative number of days")
        object.__setattr__(self, "revenue_high_override", _clean_override(self.revenue_high_override))
        object.__setattr__(self, "revenue_low_override", _clean_override(self.revenue_low_override))
        if self.expected_lifespan_years is None:
            object.__setattr__(self, "expected_lifespan_years", DEFAULT_LIFESPAN_YEARS)
        clean = {}
        for key, weight in dict(self.weight_overrides or {}).items():
            if key in DEFAULT_WEIGHTS and weight is not None:
                weight = float(weight)
                if math.isnan(weight) or math.isinf(weight):
                    raise ParameterError(f"weight of {key} must be a finite number")
                clean[key] = weight
        object.__setattr__(self, "weight_overrides", clean)

    @property
    def weights(self) -> dict[str, float]:
        """The full weight of all 18 keys: overrides replace defaults key by key."""
        return {key: float(self.weight_overrides.get(key, default)) for key, default in DEFAULT_WEIGHTS.items()}

    def weight(self, key: str) -> float:
        return self.weights[key]

    def effective_as_of(self) -> dt.date:
        return self.as_of if self.as_of is not None else dt.datetime.now(dt.timezone.utc).date()

    def window_start(self) -> dt.date:
        return self.effective_as_of() - dt.timedelta(days=self.window_days)

    def with_(self, **changes) -> "SegmentParams":
        return replace(self, **changes)


SAMPLE_AS_OF = dt.date(2026, 12, 31)


def sample_params(**changes) -> SegmentParams:
    """The sample tenant: cycle 30, percentiles 0.25/0.75, VIP at 5 orders, 3 years."""
    return SegmentParams(as_of=SAMPLE_AS_OF).with_(**changes)


SETTINGS_COLUMNS = (
    "version",
    "tenant_id",
    "expected_cycle_days",
    "bottom_percentile",
    "top_percentile",
    "vip_purchase_min",
    "expected_lifespan_years",
    "revenue_high_override",
    "revenue_low_override",
    "engagement_weights",
)


def _row_to_params(row, **extra) -> SegmentParams:
    weights = {}
    for item in row["engagement_weights"] or []:
        if item is not None and item["key"] is not None:
            weights[item["key"]] = item["weight"]
    for name in ("expected_cycle_days", "bottom_percentile", "top_percentile", "vip_purchase_min"):
        if row[name] is None:
            raise ParameterError(f"tenant setting version {row['version']}: required setting {name} is missing")
    return SegmentParams(
        expected_cycle_days=int(row["expected_cycle_days"]),
        bottom_percentile=float(row["bottom_percentile"]),
        top_percentile=float(row["top_percentile"]),
        vip_purchase_min=int(row["vip_purchase_min"]),
        expected_lifespan_years=row["expected_lifespan_years"],
        revenue_high_override=row["revenue_high_override"],
        revenue_low_override=row["revenue_low_override"],
        weight_overrides=weights,
        tenant_id=row["tenant_id"],
        version=row["version"],
        **extra,
    )


def params_from_settings(settings: DataFrame, version: int | None = None, **extra) -> SegmentParams:
    """Resolve parameters from the settings row with the highest (or the given) version."""
    missing = [c for c in SETTINGS_COLUMNS if c not in settings.columns]
    if missing:
        raise ParameterError(f"tenant_setting lacks column(s): {', '.join(missing)}")
    rows = settings.select(*SETTINGS_COLUMNS)
    if version is not None:
        rows = rows.where(F.col("version") == F.lit(version))
    row = rows.where(F.col("version").isNotNull()).orderBy(F.col("version").desc()).first()
    if row is None:
        raise ParameterError("no tenant setting row found")
    return _row_to_params(row, **extra)


def all_settings_params(settings: DataFrame, **extra) -> list[SegmentParams]:
    """Parameters of every stored settings version, oldest first."""
    rows = settings.select(*SETTINGS_COLUMNS).where(F.col("version").isNotNull()).orderBy("version").collect()
    return [_row_to_params(row, **extra) for row in rows]
