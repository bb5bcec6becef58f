-- Profile rows with missing categories set to 'Unknown'.
SELECT source_file, sheet_row, user_id,
  COALESCE(age_group, 'Unknown') AS age_group, COALESCE(gender, 'Unknown') AS gender,
  COALESCE(region, 'Unknown') AS region, COALESCE(educational_board, 'Unknown') AS educational_board,
  COALESCE(primary_subject, 'Unknown') AS primary_subject, COALESCE(feature_usage, 'Unknown') AS feature_usage,
  session_duration_min
FROM profile_rows
