-- The first page of 100 records ordered by recall number, landed time, description.
SELECT position, recall_number, landed_at
FROM (
  SELECT row_number() OVER (ORDER BY recall_number, landed_at,
                                     product_description ASC NULLS FIRST) AS position,
         recall_number, landed_at
  FROM recall_records
) AS ranked
WHERE position BETWEEN 1 AND 100
