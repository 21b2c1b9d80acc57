"""buyerlens: customer segmentation on Spark.

From order, profile and activity tables, build one row per buyer with
recency/frequency/revenue tiers, a lifecycle segment, historical and
predicted lifetime value, a 0-100 engagement score and a persona, and
publish those rows by keyed replace and as CSV.
"""

from .params import DEFAULT_WEIGHTS, SegmentParams, params_from_settings, sample_params
from .sources.tables import SourceTables, load_tables

__all__ = ["DEFAULT_WEIGHTS", "SegmentParams", "SourceTables", "load_tables", "params_from_settings", "sample_params"]
