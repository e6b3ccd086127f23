-- Totals of current recalls for all subsets of the four filters.
WITH cur AS (
  SELECT recall_number, classification, product_type, upper(trim(state, ' ')) AS state,
         CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN year(try_strptime(report_date, '%Y%m%d'))::INT END AS report_year,
         NOT coalesce(regexp_full_match(termination_date, '[0-9]{8}') AND try_strptime(termination_date, '%Y%m%d') IS NOT NULL, false) AS open,
         lower(regexp_replace(trim(recalling_firm, ' '), ' +', ' ', 'g')) AS firm, classification = 'Class I' AS high
  FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, report_date DESC NULLS LAST, classification DESC NULLS LAST,
    product_type DESC NULLS LAST, recall_records.state DESC NULLS LAST, termination_date DESC NULLS LAST, recalling_firm DESC NULLS LAST) = 1
)
SELECT concat_ws(',', CASE WHEN grouping(report_year) = 0 THEN 'report_year' END, CASE WHEN grouping(classification) = 0 THEN 'classification' END,
                 CASE WHEN grouping(product_type) = 0 THEN 'product_type' END, CASE WHEN grouping(state) = 0 THEN 'state' END) AS grouped_by,
       report_year, classification, product_type, state, count(*) AS recalls, count(*) FILTER (WHERE high) AS high_risk,
       count(*) FILTER (WHERE open) AS open_recalls, count(DISTINCT firm) AS firms
FROM cur GROUP BY CUBE (report_year, classification, product_type, state)
