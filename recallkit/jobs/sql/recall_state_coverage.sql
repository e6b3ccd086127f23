-- States named by the distribution pattern of each current recall.
WITH cur AS (
  SELECT recall_number, distribution_pattern AS pattern FROM recall_records
  QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY landed_at DESC, distribution_pattern DESC NULLS LAST) = 1
), states AS (
  SELECT unnest(string_split('AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR', ' ')) AS state
)
SELECT recall_number, state, lower(pattern) LIKE '%nationwide%' AS nationwide
FROM cur, states
WHERE lower(pattern) LIKE '%nationwide%'
   OR regexp_matches(pattern, '(^|[^\p{L}\p{N}])' || state || '($|[^\p{L}\p{N}])')
   OR regexp_matches(pattern, '(^|[,;]) *(?i:' || state || ') *($|[,;])')
