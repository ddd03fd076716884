WITH ${items_and_slaughter},
${queue},
errors AS (
    SELECT doc_key, item_no, NULL AS leg FROM reconciled WHERE status <> '8'
    UNION ALL
    SELECT doc_key, NULL, (link_key, leg_label) FROM slaughter_report
    WHERE verdict IN ('PENDENTE INTEGRACAO', 'QUANT. COM DIVERGECIA', 'OP M.P <> OP P.A')
),
documents AS (
    SELECT doc_key, count(DISTINCT item_no) AS bad_items, count(DISTINCT leg) AS bad_legs
    FROM errors GROUP BY doc_key
),
postings AS (
    SELECT upper(rtrim(doc_key)) AS doc_ci, count(*) AS n FROM ledger
    WHERE rtrim(reversed) = '' AND rtrim(deleted) = '' AND posting_type NOT LIKE '%998%'
      AND rtrim(note) = '${marker}'
    GROUP BY 1
),
orders AS (
    SELECT upper(rtrim(doc_key)) AS doc_ci, count(*) AS n FROM production_order
    WHERE rtrim(target_product) <> 'MANUTENCAO' AND rtrim(close_date) <> '' AND rtrim(deleted) = ''
    GROUP BY 1
),
waiting AS (
    SELECT upper(rtrim(regexp_extract(payload_text, '"chave":"([^"]*)"', 1))) AS doc_ci, count(*) AS n
    FROM queue_text
    WHERE rtrim(status) = '1' AND regexp_matches(payload_text, '"chave":"([^"]*)"')
    GROUP BY 1
)
SELECT d.doc_key, d.bad_items, d.bad_legs, coalesce(p.n, 0) AS blocking_postings,
       coalesce(o.n, 0) AS closed_orders, coalesce(w.n, 0) AS waiting_messages,
       coalesce(p.n, 0) = 0 AND coalesce(o.n, 0) = 0 AS ready
FROM documents d
LEFT JOIN postings p ON p.doc_ci = upper(rtrim(d.doc_key))
LEFT JOIN orders o ON o.doc_ci = upper(rtrim(d.doc_key))
LEFT JOIN waiting w ON w.doc_ci = upper(rtrim(d.doc_key))
