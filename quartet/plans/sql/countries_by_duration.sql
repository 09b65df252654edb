WITH t AS (SELECT DISTINCT * FROM titles),
c AS (SELECT country, avg(CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT)) AS avg_duration
      FROM t WHERE regexp_matches(duration, '^[0-9]') GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY avg_duration DESC, country NULLS LAST) AS INTEGER) AS rank,
       country, avg_duration
FROM c ORDER BY avg_duration DESC, country NULLS LAST LIMIT 5
