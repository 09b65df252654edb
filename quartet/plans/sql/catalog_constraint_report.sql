WITH lim(column_name, lim) AS (VALUES ('show_id', 6), ('type', 10), ('title', 150), ('director', 208),
  ('casts', 1000), ('country', 150), ('date_added', 50), ('rating', 10), ('duration', 15),
  ('listed_in', 100), ('description', 250)),
lens AS (
  SELECT 'show_id' AS column_name, length(show_id) AS len FROM titles UNION ALL
  SELECT 'type', length(type) FROM titles UNION ALL
  SELECT 'title', length(title) FROM titles UNION ALL
  SELECT 'director', length(director) FROM titles UNION ALL
  SELECT 'casts', length(casts) FROM titles UNION ALL
  SELECT 'country', length(country) FROM titles UNION ALL
  SELECT 'date_added', length(date_added) FROM titles UNION ALL
  SELECT 'rating', length(rating) FROM titles UNION ALL
  SELECT 'duration', length(duration) FROM titles UNION ALL
  SELECT 'listed_in', length(listed_in) FROM titles UNION ALL
  SELECT 'description', length(description) FROM titles)
SELECT 'not_null' AS rule, 'show_id' AS column_name, CAST(NULL AS INTEGER) AS "limit",
       CAST(count(*) FILTER (WHERE show_id IS NULL) AS BIGINT) AS violations FROM titles
UNION ALL
SELECT 'unique', 'show_id', CAST(NULL AS INTEGER),
       CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM titles WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) > 1)
UNION ALL
SELECT 'max_length', l.column_name, CAST(l.lim AS INTEGER),
       CAST(count(*) FILTER (WHERE x.len > l.lim) AS BIGINT)
FROM lim l LEFT JOIN lens x ON x.column_name = l.column_name
GROUP BY l.column_name, l.lim
