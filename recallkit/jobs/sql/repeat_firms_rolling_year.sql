-- Firms with at least 3 current recalls initiated within some 365-day span.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recalling_firm DESC NULLS LAST, recall_initiation_date DESC NULLS LAST) = 1
),
typed AS (
  SELECT recalling_firm, CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS d FROM cur
  WHERE CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END IS NOT NULL
),
days AS (SELECT DISTINCT recalling_firm, d FROM typed),
windows AS (
  SELECT a.recalling_firm, a.d,
         (SELECT count(*) FROM typed t
          WHERE t.recalling_firm IS NOT DISTINCT FROM a.recalling_firm
            AND t.d BETWEEN a.d - 364 AND a.d) AS n
  FROM days a
),
best AS (
  SELECT recalling_firm, max(n) AS m FROM windows GROUP BY 1
)
SELECT b.recalling_firm, CAST(b.m AS BIGINT) AS max_recalls_365d, min(w.d) AS window_end
FROM best b JOIN windows w
  ON w.recalling_firm IS NOT DISTINCT FROM b.recalling_firm AND w.n = b.m
WHERE b.m >= 3
GROUP BY b.recalling_firm, b.m
