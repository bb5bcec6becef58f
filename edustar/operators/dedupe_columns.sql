-- Sales joined to profiles with master's headers, before fills.
SELECT r.source_file AS source_file_revenue, r.sheet_row AS sheet_row_revenue, r.transaction_id, r.user_id,
  r.sale_date AS date, r.price_pkr, r.product_category, r.revenue_model, r.payment_status,
  p.source_file AS source_file_user, p.sheet_row AS sheet_row_user,
  p.age_group, p.gender, p.region, p.educational_board, p.primary_subject, p.feature_usage, p.session_duration_min
FROM revenue_rows r
LEFT JOIN profile_rows p ON r.user_id = p.user_id AND NOT isnan(r.user_id)
