WITH t AS (SELECT DISTINCT * FROM titles),
parts AS (SELECT type, list_distinct(list_filter(list_transform(string_split(listed_in, ','), lambda x: trim(x)), lambda x: x <> '')) AS gs FROM t),
g AS (SELECT type, unnest(gs) AS genre FROM parts)
SELECT genre, count(*) AS titles,
       count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS shows
FROM g GROUP BY genre
