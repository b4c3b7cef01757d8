-- Orders, lines and revenue per order month and status label over lines that have an order.
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS order_status,
       COUNT(DISTINCT l.sales_order_id) AS n_orders, COUNT(*) AS n_lines, SUM(l.line_total) AS revenue
FROM order_lines l JOIN order_headers h ON l.sales_order_id = h.sales_order_id
GROUP BY 1, 2
