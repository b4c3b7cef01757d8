-- Order lines the sales-line report drops, with the first missing link.
SELECT l.sales_order_detail_id, l.sales_order_id, l.product_id,
  CASE WHEN h.sales_order_id IS NULL THEN 'no_order'
       WHEN p.product_id IS NULL THEN 'no_product'
       WHEN s.product_subcategory_id IS NULL THEN 'no_subcategory'
       WHEN c.product_category_id IS NULL THEN 'no_category' END AS reason
FROM order_lines l
LEFT JOIN order_headers h ON l.sales_order_id = h.sales_order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN product_categories c ON c.product_category_id = s.product_category_id
WHERE h.sales_order_id IS NULL OR p.product_id IS NULL OR s.product_subcategory_id IS NULL
   OR c.product_category_id IS NULL
