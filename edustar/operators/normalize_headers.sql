-- Profile rows under normalized headers; values untouched.
SELECT source_file, sheet_row, user_id, age_group, gender, region, educational_board,
  primary_subject, feature_usage, session_duration_min
FROM profile_rows
