-- Histogram of distinct non-empty, case-folded location pieces per recall.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, distribution_pattern DESC NULLS LAST) = 1
)
SELECT CAST(len(list_distinct(list_filter(list_transform(string_split(distribution_pattern, ','),
                lambda p: lower(trim(p, ' '))), lambda p: p <> ''))) AS INTEGER) AS breadth,
       count(*) AS recalls
FROM cur
WHERE distribution_pattern IS NOT NULL
GROUP BY 1
