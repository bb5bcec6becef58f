-- The first profile row of each user in sheet order; missing ids form one group.
SELECT source_file, sheet_row, user_id, age_group, gender, region, educational_board, primary_subject, feature_usage, session_duration_min
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN isnan(user_id) THEN NULL ELSE user_id END ORDER BY source_file, sheet_row) AS rn
  FROM profile_rows
) WHERE rn = 1
