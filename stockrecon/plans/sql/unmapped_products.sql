WITH ${items}
SELECT product, count(*) AS item_rows, count(DISTINCT doc_key) AS documents,
       min(stock_date) AS first_date, max(stock_date) AS last_date
FROM movement mv
WHERE NOT EXISTS (SELECT 1 FROM xref_live x WHERE x.legacy_key = upper(rtrim(mv.product)))
GROUP BY product
