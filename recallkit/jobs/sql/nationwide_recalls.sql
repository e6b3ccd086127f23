-- Per report year: recalls and those whose pattern mentions 'nationwide' in any case.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, report_date DESC NULLS LAST, distribution_pattern DESC NULLS LAST) = 1
)
SELECT CAST(year(CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END) AS INTEGER) AS report_year, count(*) AS recalls,
       count(*) FILTER (WHERE contains(lower(distribution_pattern), 'nationwide')) AS nationwide,
       count(*) FILTER (WHERE contains(lower(distribution_pattern), 'nationwide')) / count(*) AS share
FROM cur
WHERE CASE WHEN regexp_full_match(report_date, '[0-9]{8}') THEN try_strptime(report_date, '%Y%m%d')::DATE END IS NOT NULL
GROUP BY 1
