-- Kept revenue rows with ids truncated to bigint.
WITH kept_revenue AS (
  SELECT * FROM revenue_rows
  WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
    AND user_id IS NOT NULL AND NOT isnan(user_id)
    AND sale_date IS NOT NULL
)
SELECT source_file, sheet_row, CAST(trunc(transaction_id) AS BIGINT) AS transaction_id, CAST(trunc(user_id) AS BIGINT) AS user_id,
  sale_date AS date, price_pkr, product_category, revenue_model, payment_status
FROM kept_revenue
