-- Revenue, lines and orders per product category and order year over the report's lines.
WITH pd AS (
  SELECT p.product_id, p.name, p.standard_cost, p.list_price, p.days_to_manufacture,
         CASE rtrim(p.product_line) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Standard' END AS product_line,
         CASE rtrim(p.class) WHEN 'H' THEN 'High' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Low' END AS product_class,
         CASE rtrim(p.style) WHEN 'W' THEN 'Womens' WHEN 'M' THEN 'Mens' WHEN 'U' THEN 'Universal' END AS product_style,
         s.name AS product_subcategory, c.name AS product_category
  FROM products p
  JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
  JOIN product_categories c ON c.product_category_id = s.product_category_id
), kept AS (
  SELECT l.sales_order_id, h.order_date, h.due_date, h.ship_date, CASE h.status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered' WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' END AS order_status,
         COALESCE(per.first_name, '') || ' ' || COALESCE(per.last_name, '') AS sales_person_name,
         h.sales_person_id, l.sales_order_detail_id, l.order_qty, l.unit_price, l.unit_price_discount, l.line_total,
         t.name AS territory_name, t."group" AS territory_group, cr.name AS country_region_name,
         pd.product_id, pd.name, pd.standard_cost, pd.list_price, pd.days_to_manufacture, pd.product_line,
         pd.product_class, pd.product_style, pd.product_subcategory, pd.product_category
  FROM order_lines l
  JOIN order_headers h ON l.sales_order_id = h.sales_order_id
  JOIN pd ON pd.product_id = l.product_id
  LEFT JOIN sales_people sp ON h.sales_person_id = sp.business_entity_id
  LEFT JOIN employees e ON sp.business_entity_id = e.business_entity_id
  LEFT JOIN persons per ON per.business_entity_id = e.business_entity_id
  LEFT JOIN territories t ON sp.territory_id = t.territory_id
  LEFT JOIN country_regions cr ON t.country_region_code = cr.country_region_code
)
SELECT product_category, CAST(year(order_date) AS INTEGER) AS year, SUM(line_total) AS revenue,
       COUNT(*) AS n_lines, COUNT(DISTINCT sales_order_id) AS n_orders
FROM kept
GROUP BY 1, 2
