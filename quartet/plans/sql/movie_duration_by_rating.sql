WITH t AS (SELECT DISTINCT * FROM titles)
SELECT rating, avg(CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT)) AS avg_duration
FROM t WHERE type = 'Movie' AND regexp_matches(duration, '^[0-9]')
GROUP BY rating
