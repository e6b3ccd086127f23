-- Product mart: eight product columns of the enriched table.
SELECT
  product_type, classification, recall_number,
  coalesce(product_description, 'Unknown') AS product_description,
  reason_for_recall,
  CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
       THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date,
  CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}')
       THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END AS center_classification_date,
  coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                THEN try_strptime(termination_date, '%Y%m%d')::DATE END,
           DATE '9999-12-31') AS termination_date
FROM recall_records
