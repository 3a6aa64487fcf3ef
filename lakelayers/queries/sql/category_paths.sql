WITH RECURSIVE nodes AS $newest_productcategory,
rooted(id, root_category_id, tree_depth, category_path) AS (
    SELECT product_category_id, product_category_id, 0, product_category_id::TEXT FROM nodes
    WHERE parent_category_id IS NULL
    UNION ALL
    SELECT product_category_id, root_category_id, tree_depth + 1, category_path || '/' || product_category_id
    FROM rooted JOIN nodes ON parent_category_id = id
),
orphans AS (SELECT category FROM $category_ancestors WHERE ancestor NOT IN (SELECT product_category_id FROM nodes))
SELECT product_category_id,
       CASE WHEN id IS NOT NULL THEN 'ok' WHEN product_category_id IN (FROM orphans) THEN 'orphan' ELSE 'loop' END
           AS tree_status,
       root_category_id, tree_depth, category_path
FROM nodes
LEFT JOIN rooted ON id = product_category_id
