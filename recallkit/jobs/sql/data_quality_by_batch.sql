-- Per landed file version: rows and counts of missing or malformed values.
SELECT batch_name, landed_at, count(*) AS rows,
       count(*) FILTER (WHERE product_description IS NULL) AS null_description,
       count(*) FILTER (WHERE product_description = '') AS empty_description,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') THEN try_strptime(recall_initiation_date, '%Y%m%d')::DATE END) IS NULL) AS invalid_initiation,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END) IS NULL) AS bad_event_id,
       count(*) FILTER (WHERE classification IS NULL
                        OR classification NOT IN ('Class I', 'Class II', 'Class III')) AS nonstandard_class,
       count(*) FILTER (WHERE distribution_pattern IS NULL) AS null_pattern
FROM recall_records
GROUP BY 1, 2
