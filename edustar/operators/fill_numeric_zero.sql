-- Revenue rows with missing prices set to 0.
SELECT source_file, sheet_row, transaction_id, user_id, sale_date AS date,
  CASE WHEN revenue_rows.price_pkr IS NULL OR isnan(revenue_rows.price_pkr) THEN 0.0 ELSE revenue_rows.price_pkr END AS price_pkr, product_category, revenue_model, payment_status
FROM revenue_rows
