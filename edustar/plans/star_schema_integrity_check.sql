-- Violations of the star schema's laws; all zero on a correct build.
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
users AS (
  SELECT user_id, age_group, gender, region, educational_board, primary_subject
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file_revenue, sheet_row_revenue, source_file_user NULLS FIRST, sheet_row_user NULLS FIRST) AS rn FROM master
  ) WHERE rn = 1
),
products AS (
  SELECT product_category, revenue_model
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY source_file_revenue, sheet_row_revenue, source_file_user NULLS FIRST, sheet_row_user NULLS FIRST) AS rn FROM master
  ) WHERE rn = 1
),
price_range AS (
  SELECT CASE WHEN min(price_pkr) IS NULL THEN 0.0 WHEN min(price_pkr) = max(price_pkr) THEN min(price_pkr) - 0.5 ELSE min(price_pkr) END AS lo,
         CASE WHEN max(price_pkr) IS NULL THEN 1.0 WHEN min(price_pkr) = max(price_pkr) THEN max(price_pkr) + 0.5 ELSE max(price_pkr) END AS hi
  FROM master
),
edges AS (
  SELECT i, CASE WHEN i = 20 THEN hi ELSE CAST(i AS DOUBLE) * ((hi - lo) / 20.0) + lo END AS e
  FROM price_range, range(21) AS t(i)
),
bins AS (
  SELECT a.i AS bin, a.e AS lower, b.e AS upper FROM edges a JOIN edges b ON b.i = a.i + 1
),
binned AS (
  SELECT (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 19 AND e <= m.price_pkr) AS bin FROM master m
),
histogram AS (
  SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lower, bins.upper, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
  FROM bins LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON c.bin = bins.bin
),
ages AS (
  SELECT age_group, CAST(count(*) AS BIGINT) AS count FROM users GROUP BY age_group
)
SELECT 'user_key_repeats' AS "check", CAST((SELECT count(*) FROM (SELECT user_id FROM users GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'product_key_repeats', CAST((SELECT count(*) FROM (SELECT product_category FROM products GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fact_without_user', CAST((SELECT count(*) FROM master m WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = m.user_id)) AS BIGINT)
UNION ALL SELECT 'fact_without_product', CAST((SELECT count(*) FROM master m WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_category = m.product_category)) AS BIGINT)
UNION ALL SELECT 'histogram_total', CAST(abs((SELECT sum(count) FROM histogram) - (SELECT count(*) FROM master)) AS BIGINT)
UNION ALL SELECT 'age_total', CAST(abs((SELECT sum(count) FROM ages) - (SELECT count(*) FROM users)) AS BIGINT)
