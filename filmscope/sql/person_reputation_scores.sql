-- Mean vote_average per director, lead star and writer over rated films, with a per-role default row.
rated AS (SELECT * FROM films WHERE rating IS NOT NULL),
overall AS (SELECT avg(vote_average) AS g, count(*) AS n FROM rated),
long AS (
  SELECT UNNEST([{'role': 'Director', 'name': Director}, {'role': 'Star1', 'name': Star1}, {'role': 'Writer', 'name': Writer}]) AS p,
         vote_average
  FROM rated
),
per_name AS (
  SELECT p.role AS role, p.name AS name, avg(vote_average) AS s, count(*) AS n FROM long WHERE p.name IS NOT NULL GROUP BY 1, 2
)
SELECT role, name, coalesce(s, (SELECT g FROM overall)) AS score, n FROM per_name
UNION ALL
SELECT r, NULL, g, n FROM overall, (VALUES ('Director'), ('Star1'), ('Writer')) t(r)
