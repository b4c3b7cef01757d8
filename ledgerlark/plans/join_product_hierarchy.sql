-- Order lines with product, subcategory and category names; any missing link drops the line.
SELECT l.sales_order_detail_id, l.sales_order_id, l.product_id, p.name AS product_name,
       s.name AS product_subcategory, c.name AS product_category
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
JOIN product_categories c ON c.product_category_id = s.product_category_id
