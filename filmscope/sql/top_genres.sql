-- The ten most frequent tags among timed lines, 'Unknown' removed first.
counts AS (
  SELECT genre, count(*) AS n FROM (SELECT UNNEST(tags) AS genre FROM timed) WHERE genre <> 'Unknown' GROUP BY genre
)
SELECT genre, n FROM counts ORDER BY n DESC, genre LIMIT 10
