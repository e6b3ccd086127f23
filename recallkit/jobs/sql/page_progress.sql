-- Pages of 100 records per batch: size, start offset, running total, short flag.
WITH counts AS (
  SELECT batch_name, count(*) AS n FROM recall_records GROUP BY batch_name
), pages AS (
  SELECT batch_name, n, unnest(range(0, CAST(ceil(n / 100.0) AS BIGINT))) AS page FROM counts
)
SELECT
  batch_name,
  CAST(page AS INTEGER) AS page,
  CAST(least(100, n - page * 100) AS INTEGER) AS records,
  CAST(page * 100 AS BIGINT) AS start_offset,
  CAST(page * 100 + least(100, n - page * 100) AS BIGINT) AS running_total,
  least(100, n - page * 100) < 100 AS short_page
FROM pages
