-- Suffixed overlapping headers of the enrichment join, with both keys.
SELECT r.source_file AS source_file_revenue, r.sheet_row AS sheet_row_revenue,
  p.source_file AS source_file_user, p.sheet_row AS sheet_row_user,
  r.user_id AS sale_user_key, p.user_id AS profile_user_key
FROM revenue_rows r
LEFT JOIN profile_rows p ON r.user_id = p.user_id AND NOT isnan(r.user_id)
