-- Sheet positions delivered more than once.
SELECT 'revenue_rows' AS "table", source_file, sheet_row, CAST(count(*) AS BIGINT) AS copies
FROM revenue_rows GROUP BY source_file, sheet_row HAVING count(*) > 1
UNION ALL
SELECT 'profile_rows', source_file, sheet_row, CAST(count(*) AS BIGINT)
FROM profile_rows GROUP BY source_file, sheet_row HAVING count(*) > 1
