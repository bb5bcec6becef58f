-- Users left 'Unknown' by the first-row rule though a later master row had a value.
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
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file_revenue, sheet_row_revenue, source_file_user NULLS FIRST, sheet_row_user NULLS FIRST) AS rn FROM master) WHERE rn = 1
),
real_values AS (
  SELECT user_id, bool_or(age_group <> 'Unknown') AS real_age_group, bool_or(gender <> 'Unknown') AS real_gender, bool_or(region <> 'Unknown') AS real_region, bool_or(educational_board <> 'Unknown') AS real_educational_board, bool_or(primary_subject <> 'Unknown') AS real_primary_subject FROM master GROUP BY user_id
)
SELECT 'age_group' AS attribute, CAST(count(*) FILTER (WHERE f.age_group = 'Unknown' AND v.real_age_group) AS BIGINT) AS users FROM first_rows f JOIN real_values v USING (user_id)
UNION ALL SELECT 'gender' AS attribute, CAST(count(*) FILTER (WHERE f.gender = 'Unknown' AND v.real_gender) AS BIGINT) AS users FROM first_rows f JOIN real_values v USING (user_id)
UNION ALL SELECT 'region' AS attribute, CAST(count(*) FILTER (WHERE f.region = 'Unknown' AND v.real_region) AS BIGINT) AS users FROM first_rows f JOIN real_values v USING (user_id)
UNION ALL SELECT 'educational_board' AS attribute, CAST(count(*) FILTER (WHERE f.educational_board = 'Unknown' AND v.real_educational_board) AS BIGINT) AS users FROM first_rows f JOIN real_values v USING (user_id)
UNION ALL SELECT 'primary_subject' AS attribute, CAST(count(*) FILTER (WHERE f.primary_subject = 'Unknown' AND v.real_primary_subject) AS BIGINT) AS users FROM first_rows f JOIN real_values v USING (user_id)
