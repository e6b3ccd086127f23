-- Publish decision per staged file against the published object of the same exact name.
WITH rows AS (SELECT DISTINCT * FROM file_listing),
staged AS (
  SELECT folder, path, max(length) AS staged_length FROM rows WHERE store = 'staged' GROUP BY 1, 2
),
published AS (
  SELECT folder, path, max(length) AS published_length FROM rows WHERE store = 'published' GROUP BY 1, 2
)
SELECT s.folder, s.path, s.staged_length, p.published_length,
       CASE WHEN s.staged_length = 0 THEN 'skip'
            WHEN p.published_length IS NULL THEN 'new'
            WHEN s.staged_length > p.published_length THEN 'grown'
            ELSE 'skip' END AS decision
FROM staged s LEFT JOIN published p ON p.folder = s.folder AND p.path = s.folder || '/' || s.path
