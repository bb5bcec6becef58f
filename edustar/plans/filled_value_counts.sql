-- Master rows that received each fill value.
WITH kept_revenue AS (
  SELECT * FROM revenue_rows
  WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
    AND user_id IS NOT NULL AND NOT isnan(user_id)
    AND sale_date IS NOT NULL
),
keyed_profiles AS (
  SELECT * FROM profile_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id)
),
joined AS (
  SELECT r.price_pkr, p.session_duration_min, r.product_category, r.revenue_model, r.payment_status,
    p.age_group, p.gender, p.region, p.educational_board, p.primary_subject, p.feature_usage
  FROM kept_revenue r LEFT JOIN keyed_profiles p ON r.user_id = p.user_id
)
SELECT 'price_pkr' AS "column", CAST(count(*) FILTER (WHERE price_pkr IS NULL OR isnan(price_pkr)) AS BIGINT) AS filled FROM joined
UNION ALL SELECT 'session_duration_min', CAST(count(*) FILTER (WHERE session_duration_min IS NULL OR isnan(session_duration_min)) AS BIGINT) FROM joined
UNION ALL SELECT 'revenue_model', CAST(count(*) FILTER (WHERE revenue_model IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'product_category', CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'payment_status', CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'age_group', CAST(count(*) FILTER (WHERE age_group IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'gender', CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'region', CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'educational_board', CAST(count(*) FILTER (WHERE educational_board IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'primary_subject', CAST(count(*) FILTER (WHERE primary_subject IS NULL) AS BIGINT) FROM joined
UNION ALL SELECT 'feature_usage', CAST(count(*) FILTER (WHERE feature_usage IS NULL) AS BIGINT) FROM joined
