WITH t AS (SELECT DISTINCT * FROM titles),
parts AS (SELECT type, list_distinct(list_filter(list_transform(string_split(casts, ','), lambda x: trim(x)), lambda x: x <> '')) AS xs FROM t),
a AS (SELECT type, unnest(xs) AS actor FROM parts)
SELECT actor, count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS shows
FROM a GROUP BY actor
HAVING count(*) FILTER (WHERE type = 'Movie') > 0 AND count(*) FILTER (WHERE type = 'TV Show') > 0
