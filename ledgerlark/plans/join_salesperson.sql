-- Every order with its salesperson's name through salesperson, employee and person.
SELECT h.sales_order_id, h.sales_person_id,
       COALESCE(per.first_name, '') || ' ' || COALESCE(per.last_name, '') AS sales_person_name
FROM order_headers h
LEFT JOIN sales_people sp ON h.sales_person_id = sp.business_entity_id
LEFT JOIN employees e ON sp.business_entity_id = e.business_entity_id
LEFT JOIN persons per ON per.business_entity_id = e.business_entity_id
