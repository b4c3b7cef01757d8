-- Where each salesperson's employee, person, territory and country links break.
SELECT sp.business_entity_id,
       e.business_entity_id IS NOT NULL AS is_employee,
       per.business_entity_id IS NOT NULL AS has_person,
       per.business_entity_id IS NOT NULL AND per.last_name IS NOT NULL AS has_last_name,
       t.territory_id IS NOT NULL AS has_territory,
       t.territory_id IS NOT NULL AND cr.country_region_code IS NOT NULL AS has_country,
       COALESCE(per.first_name, '') || ' ' || COALESCE(per.last_name, '') AS sales_person_name
FROM sales_people sp
LEFT JOIN employees e ON sp.business_entity_id = e.business_entity_id
LEFT JOIN persons per ON per.business_entity_id = e.business_entity_id
LEFT JOIN territories t ON sp.territory_id = t.territory_id
LEFT JOIN country_regions cr ON t.country_region_code = cr.country_region_code
