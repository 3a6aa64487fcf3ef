-- Every id that a category reaches by following parents, itself and ids without a row included.
WITH RECURSIVE categories AS $newest_productcategory,
reach(category, ancestor) AS (
    SELECT product_category_id, product_category_id FROM categories
    UNION
    SELECT category, parent_category_id FROM reach JOIN categories ON product_category_id = ancestor
    WHERE parent_category_id IS NOT NULL
)
SELECT * FROM reach
