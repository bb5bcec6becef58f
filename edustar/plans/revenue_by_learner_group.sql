WITH ledger AS (
    SELECT CAST(trunc(transaction_id) AS BIGINT) AS transaction_id, CAST(trunc(user_id) AS BIGINT) AS user_id, sale_date AS date,
        CASE WHEN price_pkr IS NULL OR isnan(price_pkr) THEN 0 ELSE price_pkr END AS price_pkr,
        coalesce(product_category, 'Unknown') AS product_category, lower(payment_status) AS status
    FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trunc(transaction_id) ORDER BY source_file DESC, sheet_row DESC) = 1
),
first_sales AS (
    SELECT source_file, sheet_row, user_id AS key, CAST(trunc(user_id) AS BIGINT) AS user_id FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trunc(user_id) ORDER BY source_file, sheet_row) = 1
),
users AS (
    SELECT s.user_id, coalesce(p.region, 'Unknown') AS region, coalesce(p.age_group, 'Unknown') AS age_group
    FROM first_sales s LEFT JOIN profile_rows p ON s.key = p.user_id
    QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY p.source_file, p.sheet_row) = 1
)
SELECT region, age_group, product_category, count(*) AS sales, count(DISTINCT user_id) AS buyers, sum(price_pkr) AS revenue
FROM ledger JOIN users USING (user_id)
WHERE status = 'completed'
GROUP BY CUBE (region, age_group, product_category)
