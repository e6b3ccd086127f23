-- Firm mart: firm-level columns of the enriched table.
SELECT
  recalling_firm, product_type, status, recall_number,
  coalesce(product_description, 'Unknown') AS product_description,
  voluntary_mandated
FROM recall_records
