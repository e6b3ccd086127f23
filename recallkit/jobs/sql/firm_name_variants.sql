-- Firm names grouped by trimmed, space-collapsed, lower-cased key over all rows.
SELECT firm_key, CAST(count(DISTINCT recalling_firm) AS INTEGER) AS variants,
       list_sort(list(DISTINCT recalling_firm)) AS variant_names, count(*) AS records
FROM (
  SELECT recalling_firm, lower(regexp_replace(trim(recalling_firm, ' '), ' +', ' ', 'g')) AS firm_key
  FROM recall_records WHERE recalling_firm IS NOT NULL
) k
GROUP BY 1
