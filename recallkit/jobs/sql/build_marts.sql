-- Rows written per mart: the geographic mart repeats per location piece.
SELECT 'product' AS mart, count(*) AS row_count FROM recall_records
UNION ALL SELECT 'geographic', CAST(sum(len(string_split(distribution_pattern, ','))) AS BIGINT) FROM recall_records WHERE distribution_pattern IS NOT NULL
UNION ALL SELECT 'timeline', count(*) FROM recall_records
UNION ALL SELECT 'firm', count(*) FROM recall_records
