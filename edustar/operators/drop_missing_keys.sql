-- Revenue rows with a transaction id, a user id and a date.
WITH kept_revenue AS (
  SELECT * FROM revenue_rows
  WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
    AND user_id IS NOT NULL AND NOT isnan(user_id)
    AND sale_date IS NOT NULL
)
SELECT source_file, sheet_row, transaction_id, user_id, sale_date AS date, price_pkr, product_category, revenue_model, payment_status
FROM kept_revenue
