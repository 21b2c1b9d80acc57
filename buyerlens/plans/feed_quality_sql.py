"""Plain SQL (DuckDB dialect) stating what the feed report returns."""

_TIMES = r"""CASE WHEN regexp_full_match(processed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       AND substr(processed_at, 1, 4) <> '0000' THEN try_cast(processed_at AS TIMESTAMPTZ) END IS NULL"""
_PRICES = r"NOT coalesce(regexp_full_match(current_total_price, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)"


def _feed(name: str, no_time: str = "created_at IS NULL", bad_price: str = "false") -> str:
    return f"""
SELECT '{name}' AS table_name, (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS row_count, count(*) - count(DISTINCT f) AS copies,
       count(*) FILTER (WHERE profile_id IS NULL) AS no_profile,
       count(*) FILTER (WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM member_profile WHERE id IS NOT NULL)) AS unknown_profile,
       count(*) FILTER (WHERE {no_time}) AS no_time, count(*) FILTER (WHERE {bad_price}) AS bad_price
FROM {name} f GROUP BY ALL"""


FEED_QUALITY_SQL = " UNION ALL ".join([
    _feed("shop_order", _TIMES, _PRICES),
    *map(_feed, ("post_like", "post_comment", "push_out", "contest_entry", "profile_activity", "post_asset", "community_post", "wallet_transaction"))])
