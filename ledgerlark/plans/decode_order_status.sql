-- Each order's status code with its label; unknown codes give NULL.
SELECT h.sales_order_id, h.status, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS order_status FROM order_headers h
