WITH headers AS (
    SELECT 'ENTRADA' AS direction, * FROM inbound_header
    UNION ALL
    SELECT 'SAIDA' AS direction, * FROM outbound_header
),
items AS (
    SELECT 'ENTRADA' AS direction, * FROM inbound_item
    UNION ALL
    SELECT 'SAIDA' AS direction, * FROM outbound_item
),
single AS (
    SELECT direction, doc_key FROM headers GROUP BY direction, doc_key HAVING count(*) = 1
)
SELECT i.direction, i.doc_key, i.item_no, i.subitem_no, i.product, i.qty, i.aux_qty,
       rtrim(h.branch) AS branch, h.stock_date, h.move_date, h.doc_no, h.move_type,
       m.profile, m.integrates
FROM items i
JOIN single s ON s.direction = i.direction AND s.doc_key = i.doc_key
JOIN headers h ON h.direction = i.direction AND h.doc_key = i.doc_key
LEFT JOIN move_type m ON m.move_type = h.move_type
WHERE i.item_no IS NOT NULL
