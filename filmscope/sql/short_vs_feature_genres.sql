-- Each class's ten leading genre shares, side by side.
rows_ AS (SELECT genre, is_short FROM tagged WHERE genre <> 'Unknown'),
shares AS (
  SELECT genre, is_short, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY is_short) AS share
  FROM rows_ GROUP BY genre, is_short
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY is_short ORDER BY n DESC, genre) AS rk FROM shares),
s AS (SELECT genre, share AS shorts_pct FROM ranked WHERE is_short AND rk <= 10),
f AS (SELECT genre, share AS features_pct FROM ranked WHERE NOT is_short AND rk <= 10)
SELECT coalesce(s.genre, f.genre) AS genre, shorts_pct, features_pct FROM s FULL OUTER JOIN f ON s.genre = f.genre
