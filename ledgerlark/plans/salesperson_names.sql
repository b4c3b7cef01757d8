-- Display name per salesperson; missing parts count as empty text.
SELECT sp.business_entity_id,
       COALESCE(per.first_name, '') || ' ' || COALESCE(per.last_name, '') AS sales_person_name
FROM sales_people sp
LEFT JOIN employees e ON sp.business_entity_id = e.business_entity_id
LEFT JOIN persons per ON per.business_entity_id = e.business_entity_id
