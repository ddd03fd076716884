SELECT upper(rtrim(legacy_product)) AS legacy_code, count(*) AS live_rows,
       list_sort(list_distinct(list(rtrim(target_product)))) AS targets
FROM product_xref
WHERE deleted IS NOT NULL AND rtrim(deleted) = '' AND legacy_product IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
