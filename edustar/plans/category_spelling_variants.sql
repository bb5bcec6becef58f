-- Category spellings that differ only by case or white space.
WITH spellings AS (
  SELECT product_category AS spelling, count(*) AS n FROM revenue_rows
  WHERE product_category IS NOT NULL GROUP BY product_category
),
folded AS (
  SELECT spelling, n,
    lower(regexp_replace(regexp_replace(spelling, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g'), '[\s\x0B\x{85}\pZ]+', ' ', 'g')) AS folded
  FROM spellings
)
SELECT spelling, folded, CAST(n AS BIGINT) AS rows FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) >= 2)
