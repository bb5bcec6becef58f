-- Categories with several revenue models, and the one the product dimension keeps.
WITH kept_revenue AS (
  SELECT * FROM revenue_rows
  WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
    AND user_id IS NOT NULL AND NOT isnan(user_id)
    AND sale_date IS NOT NULL
),
keyed_profiles AS (
  SELECT * FROM profile_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id)
),
master AS (
  SELECT
    r.source_file AS source_file_revenue,
    r.sheet_row AS sheet_row_revenue,
    CAST(trunc(r.transaction_id) AS BIGINT) AS transaction_id,
    CAST(trunc(r.user_id) AS BIGINT) AS user_id,
    r.sale_date AS date,
    CASE WHEN r.price_pkr IS NULL OR isnan(r.price_pkr) THEN 0.0 ELSE r.price_pkr END AS price_pkr,
    COALESCE(r.product_category, 'Unknown') AS product_category,
    COALESCE(r.revenue_model, 'Unknown') AS revenue_model,
    COALESCE(r.payment_status, 'Unknown') AS payment_status,
    p.source_file AS source_file_user,
    p.sheet_row AS sheet_row_user,
    COALESCE(p.age_group, 'Unknown') AS age_group,
    COALESCE(p.gender, 'Unknown') AS gender,
    COALESCE(p.region, 'Unknown') AS region,
    COALESCE(p.educational_board, 'Unknown') AS educational_board,
    COALESCE(p.primary_subject, 'Unknown') AS primary_subject,
    COALESCE(p.feature_usage, 'Unknown') AS feature_usage,
    CASE WHEN p.session_duration_min IS NULL OR isnan(p.session_duration_min) THEN 0.0 ELSE p.session_duration_min END AS session_duration_min,
    r.transaction_id AS raw_transaction_id,
    r.user_id AS raw_user_id
  FROM kept_revenue r
  LEFT JOIN keyed_profiles p ON r.user_id = p.user_id
),
products AS (
  SELECT product_category, revenue_model
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY source_file_revenue, sheet_row_revenue, source_file_user NULLS FIRST, sheet_row_user NULLS FIRST) AS rn FROM master
  ) WHERE rn = 1
)
SELECT m.product_category, CAST(count(DISTINCT m.revenue_model) AS BIGINT) AS models, p.revenue_model AS kept_model
FROM master m JOIN products p ON p.product_category = m.product_category
GROUP BY m.product_category, p.revenue_model HAVING count(DISTINCT m.revenue_model) >= 2
