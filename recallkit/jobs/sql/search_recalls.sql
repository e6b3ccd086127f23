-- BM25 over the words of every current recall, for three searches.
WITH current AS (
  SELECT * FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, product_description DESC NULLS LAST,
    reason_for_recall DESC NULLS LAST, recalling_firm DESC NULLS LAST) = 1
), texts AS (
  SELECT recall_number, list_transform(regexp_extract_all(concat(coalesce(product_description, ''), ' ',
    coalesce(reason_for_recall, ''), ' ', coalesce(recalling_firm, '')), '[\p{L}\p{Nd}]+'), lambda t: lower(t)) AS terms
  FROM current
), asked AS (
  SELECT DISTINCT query, unnest(string_split(query, ' ')) AS term
  FROM (VALUES ('undeclared peanuts'), ('listeria ice cream'), ('hard plastic')) q(query)
), size AS (
  SELECT count(*) AS n, avg(len(terms)) AS mean FROM texts
), found AS (
  SELECT recall_number, term, count(*) AS f, any_value(length) AS length
  FROM (SELECT recall_number, len(terms) AS length, unnest(terms) AS term FROM texts)
  WHERE term IN (SELECT term FROM asked) GROUP BY 1, 2
), holders AS (
  SELECT term, count(*) AS held FROM found GROUP BY 1
), scored AS (
  SELECT query, recall_number,
         round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN found USING (term) JOIN holders USING (term) CROSS JOIN size GROUP BY 1, 2
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, recall_number)::INT AS rank, recall_number, score
FROM scored QUALIFY rank <= 10
