-- Fact rows with each sheet position loaded once.
WITH revenue_once AS (SELECT DISTINCT * FROM revenue_rows),
profile_once AS (SELECT DISTINCT * FROM profile_rows),
kept_revenue AS (
  SELECT * FROM revenue_once
  WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
    AND user_id IS NOT NULL AND NOT isnan(user_id)
    AND sale_date IS NOT NULL
),
keyed_profiles AS (
  SELECT * FROM profile_once WHERE user_id IS NOT NULL AND NOT isnan(user_id)
)
SELECT r.source_file, r.sheet_row, r.sale_date AS date, CAST(trunc(r.transaction_id) AS BIGINT) AS transaction_id,
  CASE WHEN r.price_pkr IS NULL OR isnan(r.price_pkr) THEN 0.0 ELSE r.price_pkr END AS price_pkr,
  CASE WHEN p.session_duration_min IS NULL OR isnan(p.session_duration_min) THEN 0.0 ELSE p.session_duration_min END AS session_duration_min,
  CAST(trunc(r.user_id) AS BIGINT) AS user_id, COALESCE(r.product_category, 'Unknown') AS product_category
FROM kept_revenue r LEFT JOIN keyed_profiles p ON r.user_id = p.user_id
