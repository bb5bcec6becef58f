WITH rows AS (
    SELECT DISTINCT user_id, source_file, sheet_row, age_group, gender, region, educational_board, primary_subject
    FROM profile_rows
    WHERE user_id IS NOT NULL AND NOT isnan(user_id)
),
compared AS (
    SELECT *,
        row_number() OVER w = 1
        OR age_group IS DISTINCT FROM lag(age_group) OVER w
        OR gender IS DISTINCT FROM lag(gender) OVER w
        OR region IS DISTINCT FROM lag(region) OVER w
        OR educational_board IS DISTINCT FROM lag(educational_board) OVER w
        OR primary_subject IS DISTINCT FROM lag(primary_subject) OVER w AS starts
    FROM rows
    WINDOW w AS (PARTITION BY user_id ORDER BY source_file, sheet_row)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file, sheet_row) AS version,
        count(*) OVER (PARTITION BY user_id) AS versions
    FROM compared
    WHERE starts
)
SELECT user_id, CAST(version AS INTEGER) AS version, source_file, sheet_row, age_group, gender, region,
    educational_board, primary_subject, version = versions AS is_current
FROM numbered
