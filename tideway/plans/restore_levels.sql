-- Depth of each target table in its parent chain; loadable below eight.
WITH RECURSIVE tables AS (
    SELECT DISTINCT table_name FROM target_columns
),
parents AS (
    SELECT DISTINCT table_name, linked_table AS parent FROM table_links WHERE link_kind = 'parent'
),
depth(table_name, depth) AS (
    SELECT t.table_name, 0 FROM tables t WHERE t.table_name NOT IN (SELECT table_name FROM parents)
    UNION
    SELECT p.table_name, d.depth + 1 FROM parents p JOIN depth d ON p.parent = d.table_name
    WHERE d.depth < (SELECT count(*) FROM tables)
)
SELECT t.table_name, CAST(min(d.depth) AS INTEGER) AS depth, min(d.depth) < 8 AS loadable
FROM tables t LEFT JOIN depth d ON t.table_name = d.table_name
GROUP BY t.table_name
