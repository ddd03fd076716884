WITH codes AS (SELECT DISTINCT product FROM product WHERE product IS NOT NULL),
xref_live AS (
    SELECT upper(rtrim(legacy_product)) AS legacy_key, rtrim(target_product) AS target_product
    FROM product_xref
    WHERE deleted IS NOT NULL AND rtrim(deleted) = '' AND legacy_product IS NOT NULL
)
SELECT c.product, x.target_product
FROM codes c LEFT JOIN xref_live x ON x.legacy_key = upper(rtrim(c.product))
