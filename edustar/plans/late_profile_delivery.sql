-- What changes for each learner when the first profile file by name arrives after all others.
WITH sales AS (
    SELECT source_file, sheet_row, user_id AS key, CAST(trunc(user_id) AS BIGINT) AS user_id FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
),
profiles AS (
    SELECT source_file AS file, sheet_row AS line, user_id AS key,
        source_file = (SELECT min(source_file) FROM profile_rows) AS late,
        [coalesce(age_group, 'Unknown'), coalesce(gender, 'Unknown'), coalesce(region, 'Unknown'),
            coalesce(educational_board, 'Unknown'), coalesce(primary_subject, 'Unknown')] AS attributes
    FROM profile_rows WHERE user_id IS NOT NULL AND NOT isnan(user_id)
),
joined AS (
    SELECT 'before' AS state, s.*, p.* EXCLUDE (key)
    FROM sales s LEFT JOIN (SELECT * FROM profiles WHERE NOT late) p ON s.key = p.key
    UNION ALL
    SELECT 'after', s.*, p.* EXCLUDE (key) FROM sales s LEFT JOIN profiles p ON s.key = p.key
),
learners AS (
    SELECT state, user_id, count(*) AS fact_rows, coalesce(bool_or(late), false) AS concerned,
        first(coalesce(attributes, ['Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'])
            ORDER BY source_file, sheet_row, file NULLS FIRST, line NULLS FIRST) AS attributes
    FROM joined GROUP BY state, user_id
)
SELECT a.user_id, b.fact_rows AS fact_rows_before, a.fact_rows AS fact_rows_after,
    a.attributes <> b.attributes AS dimension_changed
FROM learners a JOIN learners b ON a.user_id = b.user_id AND a.state = 'after' AND b.state = 'before'
WHERE a.concerned
