"""Plain SQL (DuckDB dialect) stating what the campaign report returns."""

from ..operators.rfm_sql import MACRO_SEGMENTS_SQL
from ..sources.orders_sql import CLEAN_ORDERS_CTE

CAMPAIGN_RESULTS_SQL = f"""
WITH segments AS ({MACRO_SEGMENTS_SQL}),
latest AS (
  SELECT * FROM shop_order QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC) = 1
),
{CLEAN_ORDERS_CTE.replace('FROM shop_order', 'FROM latest').replace('SELECT', 'SELECT order_number,', 1)},
messages AS (
  SELECT DISTINCT a.id, a.profile_id, a.created_at, a.type, a.metadata::JSON ->> '$.campaign' AS campaign
  FROM profile_activity a JOIN member_profile p ON p.id = a.profile_id AND NOT coalesce(p.tenant_admin, false)
  WHERE a.type IN ('MESSAGE_READ', 'MESSAGE_CLICKED') AND a.created_at IS NOT NULL
    AND json_type(try_cast(a.metadata AS JSON), '$.campaign') = 'VARCHAR'
),
credited AS (
  SELECT o.order_number, o.profile_id, o.price, m.campaign
  FROM clean o JOIN messages m ON m.profile_id = o.profile_id AND m.type = 'MESSAGE_CLICKED' AND m.created_at <= o.processed_at
  QUALIFY row_number() OVER (PARTITION BY o.order_number ORDER BY m.created_at DESC, m.id DESC) = 1
    AND o.processed_at - m.created_at <= INTERVAL 720 HOUR
),
bought AS (
  SELECT campaign, profile_id, count(*) AS orders, sum(price) AS revenue FROM credited GROUP BY ALL
),
members AS (
  SELECT campaign, profile_id, bool_or(type = 'MESSAGE_CLICKED') AS clicked FROM messages GROUP BY ALL
)
SELECT campaign, coalesce(macro_segment, 'No Orders') AS macro_segment, count(*) AS readers, count(*) FILTER (WHERE clicked) AS clickers,
       coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM members LEFT JOIN bought USING (campaign, profile_id) LEFT JOIN segments USING (profile_id)
GROUP BY ALL
"""
