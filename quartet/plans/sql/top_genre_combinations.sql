WITH t AS (SELECT DISTINCT * FROM titles),
c AS (SELECT listed_in, count(*) AS count FROM t GROUP BY listed_in)
SELECT CAST(row_number() OVER (ORDER BY count DESC, listed_in NULLS LAST) AS INTEGER) AS rank,
       listed_in, count
FROM c ORDER BY count DESC, listed_in NULLS LAST LIMIT 10
