-- Pairs of products in one order, over the lines the sales-line report keeps.
WITH contained AS (
  SELECT DISTINCT l.sales_order_id, l.product_id
  FROM order_lines l
  JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  JOIN products p ON p.product_id = l.product_id
  JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
  JOIN product_categories c ON c.product_category_id = s.product_category_id
), each AS (
  SELECT product_id, COUNT(*) AS n FROM contained GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, COUNT(*) AS n_orders
  FROM contained a JOIN contained b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_id_a, product_id_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
  (n_orders * (SELECT COUNT(DISTINCT sales_order_id) FROM contained))::DOUBLE / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN each a ON a.product_id = product_id_a JOIN each b ON b.product_id = product_id_b
