-- Records of the month before 2024-01-10: December 2023.
SELECT recall_number, report_date, batch_name, landed_at
FROM (
  SELECT recall_number, batch_name, landed_at,
         CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
              THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date
  FROM recall_records
) AS typed
WHERE report_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
