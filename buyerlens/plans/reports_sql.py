"""Plain SQL (DuckDB dialect) stating what the parameter and validation reports return."""

# The 18 engagement weight keys with their default weights.
_DEFAULT_WEIGHTS = """('like', 1), ('comment', 5), ('share', 6), ('profile_completion', 4), ('contest_like', 4),
  ('contest_comment', 5), ('email_click', 4), ('scratch_card', 5), ('creator_post', 6), ('poll', 6),
  ('survey', 7), ('quiz', 7), ('contest_participation', 7), ('refer_a_friend', 9), ('redeem_discount', 9),
  ('purchase_recommendation', 10), ('ugc', 9), ('redeem_loyalty', 8)"""

TENANT_PARAMS_SQL = f"""WITH latest AS (
  SELECT * FROM tenant_setting WHERE version IS NOT NULL ORDER BY version DESC LIMIT 1
),
defaults(weight_key, default_weight) AS (VALUES {_DEFAULT_WEIGHTS}),
overrides AS (
  SELECT w.key AS weight_key, last(w.weight) AS weight
  FROM (SELECT unnest(engagement_weights) AS w FROM latest)
  WHERE w.key IS NOT NULL AND w.weight IS NOT NULL GROUP BY w.key
)
SELECT d.weight_key, coalesce(o.weight, d.default_weight)::DOUBLE AS weight, l.tenant_id, l.version,
       l.expected_cycle_days, l.bottom_percentile, l.top_percentile, l.vip_purchase_min,
       coalesce(l.expected_lifespan_years, 3) AS expected_lifespan_years,
       CASE WHEN isnan(l.revenue_high_override) THEN NULL ELSE l.revenue_high_override END AS revenue_high_override,
       CASE WHEN isnan(l.revenue_low_override) THEN NULL ELSE l.revenue_low_override END AS revenue_low_override
FROM defaults d CROSS JOIN latest l LEFT JOIN overrides o ON o.weight_key = d.weight_key"""

# Required source columns and their kind: id, time, price, label or flag.
_REQUIRED = """('shop_order', 'id', 'id'), ('shop_order', 'profile_id', 'id'), ('shop_order', 'processed_at', 'time'),
  ('shop_order', 'current_total_price', 'price'),
  ('member_profile', 'id', 'id'), ('member_profile', 'tenant_admin', 'flag'), ('member_profile', 'name', 'label'),
  ('member_profile', 'email', 'label'), ('member_profile', 'photo_asset_id', 'id'),
  ('member_profile', 'referred_profile_id', 'id'), ('member_profile', 'created_at', 'time'),
  ('member_profile', 'last_updated_at', 'time'),
  ('post_like', 'profile_id', 'id'), ('post_like', 'created_at', 'time'), ('post_like', 'external_type', 'label'),
  ('post_comment', 'profile_id', 'id'), ('post_comment', 'created_at', 'time'),
  ('post_comment', 'external_type', 'label'), ('post_comment', 'external_id', 'id'),
  ('push_out', 'profile_id', 'id'), ('push_out', 'created_at', 'time'), ('push_out', 'external_type', 'label'),
  ('contest_entry', 'id', 'id'),
  ('profile_activity', 'profile_id', 'id'), ('profile_activity', 'created_at', 'time'), ('profile_activity', 'type', 'label'),
  ('post_asset', 'profile_id', 'id'), ('post_asset', 'created_at', 'time'),
  ('community_post', 'profile_id', 'id'), ('community_post', 'created_at', 'time'), ('community_post', 'post_type', 'label'),
  ('wallet_transaction', 'profile_id', 'id'), ('wallet_transaction', 'created_at', 'time'),
  ('wallet_transaction', 'state', 'label')"""

_TABLES = ["shop_order", "member_profile", "post_like", "post_comment", "push_out", "contest_entry",
           "profile_activity", "post_asset", "community_post", "wallet_transaction"]

_COLUMNS = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, column_type FROM (DESCRIBE {t})" for t in _TABLES)

SOURCE_VALIDATION_SQL = f"""WITH required(table_name, column_name, kind) AS (VALUES {_REQUIRED}),
columns AS (
  {_COLUMNS}
)
SELECT r.table_name, r.column_name, c.column_name IS NOT NULL AS present,
       coalesce(CASE r.kind
         WHEN 'id' THEN c.column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
         WHEN 'time' THEN c.column_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'VARCHAR')
         WHEN 'price' THEN c.column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT', 'VARCHAR')
                           OR c.column_type LIKE 'DECIMAL%'
         WHEN 'label' THEN c.column_type = 'VARCHAR'
         WHEN 'flag' THEN c.column_type = 'BOOLEAN' END, false) AS type_ok
FROM required r LEFT JOIN columns c ON c.table_name = r.table_name AND c.column_name = r.column_name"""
