WITH ledger AS (
    SELECT CAST(trunc(transaction_id) AS BIGINT) AS transaction_id, CAST(trunc(user_id) AS BIGINT) AS user_id, sale_date AS date,
        CASE WHEN price_pkr IS NULL OR isnan(price_pkr) THEN 0 ELSE price_pkr END AS price_pkr,
        coalesce(product_category, 'Unknown') AS product_category, lower(payment_status) AS status
    FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trunc(transaction_id) ORDER BY source_file DESC, sheet_row DESC) = 1
),
later AS (
    SELECT u.transaction_id, min({'date': c.date, 'id': c.transaction_id}) AS settled
    FROM ledger u JOIN ledger c ON u.user_id = c.user_id AND u.product_category = c.product_category AND c.date > u.date
    WHERE u.status IN ('failed', 'pending') AND c.status = 'completed'
    GROUP BY u.transaction_id
)
SELECT transaction_id, user_id, product_category, date, price_pkr, settled.id AS settled_by, settled.date AS settled_date
FROM ledger LEFT JOIN later USING (transaction_id)
WHERE status IN ('failed', 'pending')
