-- Days from initiation to classification per report year.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, report_date DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, center_classification_date DESC NULLS LAST) = 1
),
typed AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END) AS INTEGER) AS report_year,
         date_diff('day', CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END, CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END) AS lag
  FROM cur
  WHERE CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END IS NOT NULL AND CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
    AND CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') THEN try_strptime(center_classification_date, '%Y%m%d')::DATE END IS NOT NULL
)
SELECT report_year, count(*) AS recalls, avg(lag) AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS negative_lags
FROM typed
GROUP BY 1
