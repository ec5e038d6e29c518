-- Short share within each of the fifteen most common genres.
rows_ AS (SELECT genre, is_short FROM tagged WHERE genre <> 'Unknown'),
top AS (SELECT genre FROM rows_ GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 15)
SELECT genre, 100.0 * count(*) FILTER (WHERE is_short) / count(*) AS short_pct,
       100.0 * count(*) FILTER (WHERE is_short) / count(*) > 50 AS is_majority
FROM rows_ WHERE genre IN (SELECT genre FROM top) GROUP BY genre
