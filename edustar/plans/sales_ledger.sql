WITH kept AS (
    SELECT *, CAST(trunc(transaction_id) AS BIGINT) AS id FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
)
SELECT id AS transaction_id, source_file, sheet_row, sale_date AS date, CAST(trunc(user_id) AS BIGINT) AS user_id,
    CASE WHEN price_pkr IS NULL OR isnan(price_pkr) THEN 0 ELSE price_pkr END AS price_pkr,
    coalesce(product_category, 'Unknown') AS product_category,
    coalesce(revenue_model, 'Unknown') AS revenue_model,
    coalesce(payment_status, 'Unknown') AS payment_status
FROM kept
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, sheet_row DESC) = 1
