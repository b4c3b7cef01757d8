-- The five products that go best with what each customer has bought, over the lines the sales-line report keeps.
WITH contained AS (
  SELECT DISTINCT l.sales_order_id, h.customer_id, l.product_id
  FROM order_lines l
  JOIN order_headers h ON h.sales_order_id = l.sales_order_id
  JOIN products p ON p.product_id = l.product_id
  JOIN product_subcategories s ON s.product_subcategory_id = p.product_subcategory_id
  JOIN product_categories c ON c.product_category_id = s.product_category_id
), each AS (
  SELECT product_id, COUNT(*) AS n FROM contained GROUP BY product_id
), meets AS (
  SELECT a.product_id AS had, b.product_id AS other, COUNT(*) AS n
  FROM contained a JOIN contained b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), likeness AS (
  SELECT had, other, (meets.n * 1000000) // (a.n + b.n - meets.n) AS similarity
  FROM meets JOIN each a ON a.product_id = had JOIN each b ON b.product_id = other
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM contained
), scores AS (
  SELECT customer_id, other AS product_id, SUM(similarity)::BIGINT AS score
  FROM bought JOIN likeness ON had = product_id
  GROUP BY ALL
)
SELECT customer_id, (ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS position, product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
WHERE score > 0
QUALIFY position <= 5
