-- Share of recalls classified exactly 'Class I' per report month.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, report_date DESC NULLS LAST, classification DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END) AS DATE) AS report_month,
       count(*) AS recalls,
       count(*) FILTER (WHERE classification = 'Class I') AS high_risk,
       count(*) FILTER (WHERE classification = 'Class I') / count(*) AS share
FROM cur
WHERE CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END IS NOT NULL
GROUP BY 1
