-- Revenue rows under sheet headers with User_ID renamed user_id.
SELECT source_file, sheet_row, transaction_id AS "Transaction_ID", user_id, sale_date AS "Date",
  price_pkr AS "Price PKR", product_category AS "Product Category", revenue_model AS "Revenue Model",
  payment_status AS "Payment Status"
FROM revenue_rows
