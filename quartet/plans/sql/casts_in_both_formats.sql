WITH t AS (SELECT DISTINCT * FROM titles)
SELECT casts FROM t WHERE casts IS NOT NULL GROUP BY casts
HAVING count(*) FILTER (WHERE type = 'Movie') > 0 AND count(*) FILTER (WHERE type = 'TV Show') > 0
