-- One row per comma-separated piece of each record's distribution pattern.
SELECT recall_number, landed_at, distribution_pattern, trim(piece, ' ') AS distribution_location
FROM (
  SELECT recall_number, landed_at, distribution_pattern,
         unnest(string_split(distribution_pattern, ',')) AS piece
  FROM recall_records
) AS pieces
