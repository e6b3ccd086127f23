-- Recalls and distinct firms per trimmed, title-cased country.
WITH -- Current recalls: each recall number's row of its latest landed version.
cur AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, country DESC NULLS LAST, recalling_firm DESC NULLS LAST) = 1
)
SELECT array_to_string(list_transform(string_split(trim(country, ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
       count(*) AS recalls, count(DISTINCT recalling_firm) AS firms
FROM cur
GROUP BY 1
