-- Months whose count exceeds the trailing 12-month mean plus 3 sample deviations.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, report_date DESC NULLS LAST) = 1
),
counts AS (
  SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END) AS DATE) AS report_month, count(*) AS recalls
  FROM cur WHERE CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END IS NOT NULL GROUP BY 1
),
series AS (
  SELECT CAST(m AS DATE) AS report_month, coalesce(c.recalls, 0) AS recalls
  FROM (SELECT unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH)) AS m
        FROM counts) months
  LEFT JOIN counts c ON c.report_month = CAST(months.m AS DATE)
),
stats AS (
  SELECT report_month, recalls,
         row_number() OVER (ORDER BY report_month) AS i,
         avg(recalls) OVER (ORDER BY report_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_samp(recalls) OVER (ORDER BY report_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_sd
  FROM series
)
SELECT report_month, recalls, trailing_mean, trailing_sd
FROM stats
WHERE i > 12 AND recalls > trailing_mean + 3 * trailing_sd
