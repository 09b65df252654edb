WITH t AS (SELECT DISTINCT * FROM titles),
c AS (SELECT director, count(DISTINCT listed_in) AS genre_count FROM t
      WHERE director IS NOT NULL GROUP BY director)
SELECT CAST(row_number() OVER (ORDER BY genre_count DESC, director) AS INTEGER) AS rank,
       director, genre_count
FROM c ORDER BY genre_count DESC, director LIMIT 10
