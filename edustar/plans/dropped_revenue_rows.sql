-- Sales dropped for a missing key, with which keys are missing.
SELECT source_file, sheet_row,
  (transaction_id IS NULL OR isnan(transaction_id)) AS missing_transaction_id,
  (user_id IS NULL OR isnan(user_id)) AS missing_user_id,
  (sale_date IS NULL) AS missing_date
FROM revenue_rows
WHERE transaction_id IS NULL OR isnan(transaction_id) OR user_id IS NULL OR isnan(user_id) OR sale_date IS NULL
