-- Every order with its salesperson's territory and country.
SELECT h.sales_order_id, t.name AS territory_name, t."group" AS territory_group,
       cr.name AS country_region_name
FROM order_headers h
LEFT JOIN sales_people sp ON h.sales_person_id = sp.business_entity_id
LEFT JOIN territories t ON sp.territory_id = t.territory_id
LEFT JOIN country_regions cr ON t.country_region_code = cr.country_region_code
