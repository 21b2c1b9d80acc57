"""Plain SQL (DuckDB dialect) stating what the RFM, value and segment queries
return, with the sample parameters: cycle 30 days, percentiles 0.25 and
0.75, VIP at 5 orders, 3 years.
"""

from ..sources.orders_sql import CLEAN_ORDERS_CTE

# Per buyer rollup, recency and lifespan (whole 24-hour periods to the latest order time).
BUYERS_CTE = f"""{CLEAN_ORDERS_CTE},
analysis AS (SELECT max(processed_at) AS ts FROM clean),
rollup AS (
  SELECT profile_id,
         min(processed_at) AS first_purchase_date,
         max(processed_at) AS last_purchase_date,
         count(id) AS frequency,
         sum(price) AS revenue
  FROM clean WHERE profile_id IS NOT NULL GROUP BY profile_id
),
rfm AS (
  SELECT r.*,
         r.revenue::DOUBLE AS total_revenue,
         coalesce((epoch_us(a.ts) - epoch_us(r.last_purchase_date)) // 86400000000, 0) AS recency_days,
         (epoch_us(a.ts) - epoch_us(r.first_purchase_date)) // 86400000000 AS lifespan
  FROM rollup r, analysis a
)"""


def _cuts_cte(high_override: str = "NULL", low_override: str = "NULL") -> str:
    return f"""cuts AS (
  SELECT quantile_cont(frequency::DOUBLE, 0.25) AS frequency_low,
         quantile_cont(frequency::DOUBLE, 0.75) AS frequency_high,
         quantile_cont(recency_days::DOUBLE, 0.25) AS recency_low,
         quantile_cont(recency_days::DOUBLE, 0.75) AS recency_high,
         coalesce({low_override}, quantile_cont(total_revenue, 0.25)) AS revenue_low,
         coalesce({high_override}, quantile_cont(total_revenue, 0.75)) AS revenue_high,
         quantile_cont(total_revenue, 0.25) AS q_revenue_low,
         quantile_cont(total_revenue, 0.75) AS q_revenue_high
  FROM rfm
)"""


def _labelled_cte(high_override: str = "NULL", low_override: str = "NULL", cycle: int = 30) -> str:
    return f"""{BUYERS_CTE},
{_cuts_cte(high_override, low_override)},
tiers AS (
  SELECT rfm.*,
    CASE WHEN frequency >= c.frequency_high THEN 'High' WHEN frequency <= c.frequency_low THEN 'Low' ELSE 'Medium' END AS f_tier,
    CASE WHEN total_revenue >= c.revenue_high THEN 'High' WHEN total_revenue <= c.revenue_low THEN 'Low' ELSE 'Medium' END AS m_tier,
    CASE WHEN recency_days <= c.recency_low THEN 'High' WHEN recency_days >= c.recency_high THEN 'Low' ELSE 'Medium' END AS r_tier,
    CASE WHEN lifespan <= {cycle} AND frequency = 1 THEN 'New'
         WHEN last_purchase_date IS NOT NULL AND recency_days > {cycle} THEN 'Inactive'
         ELSE 'Returning' END AS audience_type
  FROM rfm, cuts c
),
labelled AS (
  SELECT *,
    CASE WHEN m_tier = 'High' AND frequency >= 5 THEN 'VIP'
         WHEN m_tier = 'Low' OR r_tier = 'Low' THEN 'At Risk'
         ELSE 'Loyal' END AS macro_segment,
    CASE WHEN frequency >= 5 THEN '5+' ELSE frequency::VARCHAR END AS purchase_tier,
    CASE WHEN frequency = 0 THEN NULL ELSE total_revenue / frequency::DOUBLE END AS raw_aov
  FROM tiers
),
valued AS (
  SELECT *,
    macro_segment || '_' || audience_type || '_Purchase ' || purchase_tier AS name_of_segment,
    round_even(total_revenue * 100, 0) / 100 AS historical_cltv,
    round_even(raw_aov * 100, 0) / 100 AS aov,
    round_even(
      CASE WHEN lifespan IS NULL OR frequency = 0 THEN NULL
           ELSE raw_aov * (frequency::DOUBLE / (greatest(lifespan, 1)::DOUBLE / 365.0::DOUBLE)) * 3.0::DOUBLE END
      * CASE WHEN recency_days > {2 * cycle} THEN 0.10::DOUBLE WHEN recency_days > {cycle} THEN 0.50::DOUBLE ELSE 1.0::DOUBLE END
      * 100, 0) / 100 AS predicted_cltv
  FROM labelled
),
icuts AS (
  SELECT coalesce(round_even(frequency_low, 0), 0)::BIGINT AS f_lo, coalesce(round_even(frequency_high, 0), 0)::BIGINT AS f_hi,
         coalesce(round_even(recency_low, 0), 0)::BIGINT AS r_lo, coalesce(round_even(recency_high, 0), 0)::BIGINT AS r_hi,
         coalesce(round_even(q_revenue_low, 0), 0)::BIGINT AS m_lo, coalesce(round_even(q_revenue_high, 0), 0)::BIGINT AS m_hi
  FROM cuts
),
bounded AS (
  SELECT v.*,
    CASE f_tier WHEN 'High' THEN f_hi WHEN 'Medium' THEN f_lo ELSE 0 END AS frequency_min,
    CASE f_tier WHEN 'High' THEN NULL WHEN 'Medium' THEN f_hi - 1 ELSE f_lo - 1 END AS frequency_max,
    CASE m_tier WHEN 'High' THEN m_hi WHEN 'Medium' THEN m_lo ELSE 0 END AS monetary_min,
    CASE m_tier WHEN 'High' THEN NULL WHEN 'Medium' THEN m_hi - 1 ELSE m_lo - 1 END AS monetary_max,
    CASE r_tier WHEN 'High' THEN 0 WHEN 'Medium' THEN r_lo + 1 ELSE r_hi + 1 END AS recency_min,
    CASE r_tier WHEN 'High' THEN r_lo WHEN 'Medium' THEN r_hi ELSE NULL END AS recency_max
  FROM valued v, icuts
)"""


SEGMENT_CTE = _labelled_cte()


def segment_cte(cycle: int) -> str:
    """The labelled buyers under another expected purchase cycle (other parameters as sample)."""
    return _labelled_cte(cycle=cycle)

CUSTOMER_ROLLUP_SQL = f"""WITH {BUYERS_CTE}
SELECT profile_id, first_purchase_date, last_purchase_date, frequency, total_revenue FROM rfm"""

CUSTOMER_RFM_SQL = f"""WITH {BUYERS_CTE}
SELECT profile_id, first_purchase_date, last_purchase_date, frequency, total_revenue, recency_days, lifespan FROM rfm"""

RFM_CUTS_SQL = f"""WITH {BUYERS_CTE}, {_cuts_cte()}
SELECT frequency_low, frequency_high, recency_low, recency_high, revenue_low, revenue_high FROM cuts"""

RFM_CUTS_OVERRIDE_SQL = f"""WITH {BUYERS_CTE}, {_cuts_cte('2500.0', '0.0')}
SELECT frequency_low, frequency_high, recency_low, recency_high, revenue_low, revenue_high FROM cuts"""

RFM_INTEGER_CUTS_SQL = f"""WITH {SEGMENT_CTE}
SELECT f_lo AS frequency_low, f_hi AS frequency_high, r_lo AS recency_low, r_hi AS recency_high,
       m_lo AS revenue_low, m_hi AS revenue_high FROM icuts"""

RFM_TIERS_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, f_tier, m_tier, r_tier FROM labelled"

RFM_TIERS_OVERRIDE_SQL = f"WITH {_labelled_cte('2500.0', '0.0')} SELECT profile_id, f_tier, m_tier, r_tier FROM labelled"

AUDIENCE_TYPES_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, audience_type FROM labelled"

MACRO_SEGMENTS_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, macro_segment FROM labelled"

PURCHASE_TIERS_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, purchase_tier FROM labelled"

SEGMENT_NAMES_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, name_of_segment FROM valued"

CUSTOMER_CLTV_SQL = f"WITH {SEGMENT_CTE} SELECT profile_id, historical_cltv, aov, predicted_cltv FROM valued"

CUSTOMER_TIER_BOUNDS_SQL = f"""WITH {SEGMENT_CTE}
SELECT profile_id, frequency_min, frequency_max, monetary_min, monetary_max, recency_min, recency_max FROM bounded"""

TIER_BOUNDS_SQL = f"""WITH {SEGMENT_CTE}
SELECT * FROM (
  SELECT 'frequency' AS dimension, 'High' AS tier, f_hi AS min_value, NULL::BIGINT AS max_value FROM icuts
  UNION ALL SELECT 'frequency', 'Medium', f_lo, f_hi - 1 FROM icuts
  UNION ALL SELECT 'frequency', 'Low', 0, f_lo - 1 FROM icuts
  UNION ALL SELECT 'monetary', 'High', m_hi, NULL FROM icuts
  UNION ALL SELECT 'monetary', 'Medium', m_lo, m_hi - 1 FROM icuts
  UNION ALL SELECT 'monetary', 'Low', 0, m_lo - 1 FROM icuts
  UNION ALL SELECT 'recency', 'High', 0, r_lo FROM icuts
  UNION ALL SELECT 'recency', 'Medium', r_lo + 1, r_hi FROM icuts
  UNION ALL SELECT 'recency', 'Low', r_hi + 1, NULL FROM icuts
)"""

SEGMENT_MIX_SUMMARY_SQL = f"""WITH {SEGMENT_CTE}
SELECT macro_segment, count(*) AS buyers, sum(revenue)::DOUBLE AS total_revenue FROM labelled GROUP BY macro_segment"""
