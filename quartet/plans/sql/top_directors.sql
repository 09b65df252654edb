WITH t AS (SELECT DISTINCT * FROM titles),
c AS (SELECT director, count(*) AS content_count FROM t WHERE director IS NOT NULL GROUP BY director)
SELECT CAST(row_number() OVER (ORDER BY content_count DESC, director) AS INTEGER) AS rank,
       director, content_count
FROM c ORDER BY content_count DESC, director LIMIT 10
