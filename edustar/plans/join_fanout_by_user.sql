-- Per sale user key: sales, profiles and joined rows.
WITH keyed_profiles AS (
  SELECT * FROM profile_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id)
),
sales AS (SELECT user_id AS user_key, count(*) AS sales FROM revenue_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id) GROUP BY user_id),
profiles AS (SELECT user_id AS user_key, count(*) AS profiles FROM keyed_profiles GROUP BY user_id)
SELECT s.user_key, CAST(s.sales AS BIGINT) AS sales, CAST(COALESCE(p.profiles, 0) AS BIGINT) AS profiles,
  CAST(s.sales * greatest(1, COALESCE(p.profiles, 0)) AS BIGINT) AS joined_rows
FROM sales s LEFT JOIN profiles p USING (user_key)
