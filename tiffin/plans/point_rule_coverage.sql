-- Listed dishes without a rule, and rules for dishes not on the menu.
SELECT DISTINCT product_id, 'no_rule' AS issue
FROM menu_products m
WHERE NOT EXISTS (SELECT 1 FROM point_rules r WHERE r.product_id = m.product_id)
UNION ALL
SELECT product_id, 'unlisted_rule' AS issue
FROM point_rules r
WHERE NOT EXISTS (SELECT 1 FROM menu_products m WHERE m.product_id = r.product_id)
