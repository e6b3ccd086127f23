-- Per trimmed, upper-cased state: recalls of each standard class and all others.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, state DESC NULLS LAST, classification DESC NULLS LAST) = 1
)
SELECT upper(trim(state, ' ')) AS state,
       count(*) FILTER (WHERE classification = 'Class I') AS class_i,
       count(*) FILTER (WHERE classification = 'Class II') AS class_ii,
       count(*) FILTER (WHERE classification = 'Class III') AS class_iii,
       count(*) FILTER (WHERE classification IS NULL
                        OR classification NOT IN ('Class I', 'Class II', 'Class III')) AS other
FROM cur
GROUP BY 1
