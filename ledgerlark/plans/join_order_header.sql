-- Order lines with their order header; lines without one are dropped.
SELECT l.sales_order_detail_id, l.sales_order_id, l.product_id, l.order_qty, l.line_total,
       h.order_date, h.due_date, h.ship_date, h.status, h.sales_person_id
FROM order_lines l JOIN order_headers h ON l.sales_order_id = h.sales_order_id
