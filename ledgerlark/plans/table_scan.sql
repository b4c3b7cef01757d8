-- Row and column count of each sales table.
SELECT t.table_name, t.n_rows, CAST(c.n_columns AS INTEGER) AS n_columns
FROM (
  SELECT 'order_lines' AS table_name, COUNT(*) AS n_rows FROM order_lines
  UNION ALL SELECT 'order_headers', COUNT(*) FROM order_headers
  UNION ALL SELECT 'products', COUNT(*) FROM products
  UNION ALL SELECT 'product_subcategories', COUNT(*) FROM product_subcategories
  UNION ALL SELECT 'product_categories', COUNT(*) FROM product_categories
  UNION ALL SELECT 'sales_people', COUNT(*) FROM sales_people
  UNION ALL SELECT 'employees', COUNT(*) FROM employees
  UNION ALL SELECT 'persons', COUNT(*) FROM persons
  UNION ALL SELECT 'territories', COUNT(*) FROM territories
  UNION ALL SELECT 'country_regions', COUNT(*) FROM country_regions
) t
JOIN (SELECT table_name, COUNT(*) AS n_columns FROM information_schema.columns GROUP BY table_name) c
  ON c.table_name = t.table_name
