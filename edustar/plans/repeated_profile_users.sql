-- Users with two or more profile rows.
SELECT user_id AS user_key, CAST(count(*) AS BIGINT) AS profile_rows,
  CAST(count(DISTINCT (source_file, sheet_row)) AS BIGINT) AS positions
FROM profile_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id)
GROUP BY user_id HAVING count(*) >= 2
