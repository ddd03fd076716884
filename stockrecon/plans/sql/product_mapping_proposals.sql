WITH ${items},
wanted AS (
    SELECT DISTINCT product, doc_key, item_no FROM movement mv
    WHERE NOT EXISTS (SELECT 1 FROM xref_live x WHERE x.legacy_key = upper(rtrim(mv.product)))
),
supported AS (
    SELECT DISTINCT w.product, w.doc_key, w.item_no, g.target_product
    FROM wanted w JOIN ledger_item_totals g
      ON g.item_no = w.item_no AND upper(g.doc_key) = upper(rtrim(w.doc_key)) AND g.target_product <> ''
),
ranked AS (
    SELECT product, target_product, count(*) AS support,
           row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, target_product) AS place
    FROM supported GROUP BY product, target_product
)
SELECT p.product, r.target_product, coalesce(r.support, 0) AS support,
       (SELECT count(*) FROM (SELECT DISTINCT doc_key, item_no FROM supported s WHERE s.product = p.product)) AS posted_items
FROM (SELECT DISTINCT product FROM wanted) p
LEFT JOIN ranked r ON r.product = p.product AND r.place = 1
