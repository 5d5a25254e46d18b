SELECT 'product_shortcuts' AS lookup, build_product AS key_value, count(*) AS rows, max(_pos) AS winner_pos,
  count(DISTINCT {'b': build_product, 'p': product}) AS variants
FROM product_shortcuts GROUP BY build_product HAVING count(*) > 1
UNION ALL
SELECT 'stage_workdays', product, count(*), max(_pos),
  count(DISTINCT {'p': product, 'o': opt_raw, 'a': assy_raw, 'd': debug_raw, 'i': int_raw, 'k': pack_raw})
FROM stage_workdays GROUP BY product HAVING count(*) > 1
