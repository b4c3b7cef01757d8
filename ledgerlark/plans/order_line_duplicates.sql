-- Line ids delivered more than once, and whether all their rows are identical.
WITH copies AS (
  SELECT sales_order_detail_id, COUNT(*) AS copies FROM order_lines GROUP BY 1 HAVING COUNT(*) >= 2
), variants AS (
  SELECT sales_order_detail_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
)
SELECT c.sales_order_detail_id, c.copies, v.n = 1 AS identical
FROM copies c JOIN variants v ON v.sales_order_detail_id = c.sales_order_detail_id
