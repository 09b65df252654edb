WITH t AS (SELECT DISTINCT * FROM titles)
SELECT title, count(DISTINCT release_year) AS versions FROM t
GROUP BY title HAVING count(DISTINCT release_year) > 1
