xref_live AS (
    SELECT upper(rtrim(legacy_product)) AS legacy_key, rtrim(target_product) AS target_product
    FROM product_xref
    WHERE deleted IS NOT NULL AND rtrim(deleted) = '' AND legacy_product IS NOT NULL
)