"""Plain SQL (DuckDB dialect) stating what the order-side queries return.

Written in the direct, row-by-row form over the raw tables registered as
views under their table names; used to check the Spark plans.
"""

# Cleaned orders with the price kept as an exact decimal.
CLEAN_ORDERS_CTE = r"""
clean AS (
  SELECT
    id,
    profile_id,
    CASE
      WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
           AND substr(processed_at, 1, 4) <> '0000'
      THEN try_cast(CASE WHEN regexp_matches(processed_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN processed_at
                         ELSE processed_at || 'Z' END AS TIMESTAMPTZ)
    END AS processed_at,
    coalesce(CASE WHEN regexp_full_match(current_total_price, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN try_cast(current_total_price AS DECIMAL(18,4)) END, 0::DECIMAL(18,4)) AS price
  FROM shop_order
)"""

ORDERS_EXTRACT_SQL = "SELECT id, profile_id, processed_at, current_total_price FROM shop_order"

ORDERS_CLEAN_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT id, profile_id, processed_at, price::DOUBLE AS current_total_price FROM clean
"""

ORDERS_CAPPED_SQL = f"""
WITH capped AS (
  SELECT * FROM shop_order ORDER BY id ASC NULLS LAST, updated_at, ingested_at LIMIT 1000
),
{CLEAN_ORDERS_CTE.replace('FROM shop_order', 'FROM capped')}
SELECT id, profile_id, processed_at, price::DOUBLE AS current_total_price FROM clean
"""

ANALYSIS_TIME_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT max(processed_at) AS analysis_ts FROM clean
"""
