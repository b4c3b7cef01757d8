-- Line count and total per order over all order lines.
SELECT sales_order_id, COUNT(*) AS n_lines, SUM(line_total) AS order_total FROM order_lines GROUP BY 1
