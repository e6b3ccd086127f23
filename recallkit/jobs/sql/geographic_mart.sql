-- Geographic mart: one row per location piece, the piece itself not shown.
SELECT
  recall_number,
  upper(trim(state, ' ')) AS state,
  array_to_string(list_transform(string_split(trim(country, ' '), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
  city,
  distribution_pattern,
  CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
       THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END AS recall_initiation_date
FROM (
  SELECT *, unnest(string_split(distribution_pattern, ',')) AS piece
  FROM recall_records
) AS pieces
