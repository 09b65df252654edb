WITH t AS (SELECT DISTINCT * FROM titles),
d AS (SELECT *, CASE WHEN regexp_matches(trim(date_added), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                     THEN CAST(try_strptime(trim(date_added), '%B %d, %Y') AS DATE) END AS added
      FROM t),
c AS (SELECT listed_in AS genre, count(*) AS content_count FROM d
      WHERE country ILIKE '%India%' AND added >= DATE '2026-01-01' - INTERVAL 5 YEAR
      GROUP BY listed_in)
SELECT CAST(row_number() OVER (ORDER BY content_count DESC, genre NULLS LAST) AS INTEGER) AS rank,
       genre, content_count
FROM c ORDER BY content_count DESC, genre NULLS LAST LIMIT 10
