-- Each product's line, class and style labels; codes compare without trailing spaces.
SELECT product_id,
  CASE rtrim(product_line) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Standard' END AS product_line,
  CASE rtrim(class) WHEN 'H' THEN 'High' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Low' END AS product_class,
  CASE rtrim(style) WHEN 'W' THEN 'Womens' WHEN 'M' THEN 'Mens' WHEN 'U' THEN 'Universal' END AS product_style
FROM products
