-- Orders per number of lines, with their revenue.
WITH sizes AS (
  SELECT sales_order_id, COUNT(*) AS n_lines, SUM(line_total) AS revenue FROM order_lines GROUP BY 1
)
SELECT n_lines, COUNT(*) AS n_orders, SUM(revenue) AS revenue FROM sizes GROUP BY 1
