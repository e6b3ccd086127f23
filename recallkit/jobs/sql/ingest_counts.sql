-- Records per report month (NULL for invalid dates) plus one total row.
SELECT report_month, GROUPING(report_month) = 1 AS is_total, count(*) AS records
FROM (
  SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
              THEN try_strptime(report_date, '%Y%m%d')::DATE END) AS DATE) AS report_month
  FROM recall_records
) AS months
GROUP BY ROLLUP (report_month)
