-- Tables t25 and carts plus every table they link to, transitively.
WITH RECURSIVE reach(table_name) AS (
    SELECT unnest(['t25', 'carts'])
    UNION
    SELECT l.linked_table FROM table_links l JOIN reach r ON l.table_name = r.table_name
)
SELECT table_name, table_name IN ('t25', 'carts') AS requested FROM reach
