-- Typed records with normalised country and state, filled description and open end date.
SELECT
  recall_number,
  landed_at,
  array_to_string(list_transform(string_split(trim(country, ' '), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
  upper(trim(state, ' ')) AS state,
  coalesce(product_description, 'Unknown') AS product_description,
  coalesce(CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                THEN try_strptime(termination_date, '%Y%m%d')::DATE END,
           DATE '9999-12-31') AS termination_date
FROM recall_records
