-- Per firm and reason term: recalls naming it and their share of the firm's recalls.
WITH cur AS (
  SELECT recall_number, lower(regexp_replace(trim(recalling_firm, ' '), ' +', ' ', 'g')) AS firm_key, reason_for_recall AS reason
  FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, recalling_firm DESC NULLS LAST, reason_for_recall DESC NULLS LAST) = 1
), firms AS (
  SELECT firm_key, count(*) AS firm_recalls FROM cur WHERE firm_key IS NOT NULL GROUP BY 1
), terms AS (
  SELECT DISTINCT recall_number, firm_key, lower(unnest(regexp_extract_all(reason, '\p{L}+'))) AS term FROM cur WHERE firm_key IS NOT NULL
)
SELECT firm_key, term, count(*) AS recalls, any_value(firm_recalls) AS firm_recalls, count(*) / any_value(firm_recalls) AS share
FROM terms JOIN firms USING (firm_key) GROUP BY firm_key, term
