"""Plain SQL (DuckDB dialect) stating what reports over time return."""

from ..sources.orders_sql import CLEAN_ORDERS_CTE

COHORT_VALUE_SQL = f"""
WITH latest AS (
  SELECT * FROM shop_order QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC) = 1
),
{CLEAN_ORDERS_CTE.replace('FROM shop_order', 'FROM latest')},
dated AS (
  SELECT profile_id, price, date_trunc('month', processed_at AT TIME ZONE 'UTC')::DATE AS month
  FROM clean WHERE processed_at IS NOT NULL
),
buyers AS (
  SELECT profile_id, min(month) AS cohort_month FROM dated WHERE profile_id IS NOT NULL GROUP BY profile_id
),
grid AS (
  SELECT profile_id, cohort_month, unnest(generate_series(cohort_month, (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
  FROM buyers
),
per_buyer AS (
  SELECT g.profile_id, cohort_month, g.month, count(d.month) AS orders, coalesce(sum(d.price), 0) AS spent
  FROM grid g LEFT JOIN dated d ON d.profile_id = g.profile_id AND d.month = g.month
  GROUP BY ALL
),
running AS (
  SELECT *, sum(spent) OVER (PARTITION BY profile_id ORDER BY month) AS total FROM per_buyer
)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS buyers,
       count(*) FILTER (WHERE orders > 0) AS active_buyers, sum(spent)::DOUBLE AS revenue,
       quantile_cont(total::DOUBLE, 0.25) AS value_low, quantile_cont(total::DOUBLE, 0.5) AS value_median,
       quantile_cont(total::DOUBLE, 0.75) AS value_high
FROM running GROUP BY cohort_month, month
"""
