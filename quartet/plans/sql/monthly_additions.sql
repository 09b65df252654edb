WITH t AS (SELECT DISTINCT * FROM titles),
d AS (SELECT CASE WHEN regexp_matches(trim(date_added), '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
                  THEN CAST(try_strptime(trim(date_added), '%B %d, %Y') AS DATE) END AS added
      FROM t)
SELECT strftime(added, '%Y-%m') AS month, count(*) AS content_count FROM d
WHERE added >= DATE '2026-01-01' - INTERVAL 2 YEAR
GROUP BY 1
