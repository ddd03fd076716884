WITH ${items_and_slaughter},
${queue},
named AS (
    SELECT regexp_extract(payload_text, '"chave":"([^"]*)"', 1) AS doc_key, record_no, status, import_date
    FROM queue_text
    WHERE regexp_matches(payload_text, '"chave":"([^"]*)"')
),
done AS (
    SELECT upper(rtrim(doc_key)) AS doc_ci, count(*) AS done_messages, max(import_date) AS last_done_date
    FROM named WHERE rtrim(status) = '2' GROUP BY 1
),
items AS (
    SELECT doc_key, count(DISTINCT (direction, item_no)) AS n
    FROM reconciled WHERE status = '4' GROUP BY 1
),
legs AS (
    SELECT doc_key, count(DISTINCT (link_key, leg_label)) AS n
    FROM slaughter_report WHERE verdict = 'PENDENTE INTEGRACAO' GROUP BY 1
),
keys AS (SELECT doc_key FROM items UNION SELECT doc_key FROM legs)
SELECT k.doc_key, coalesce(i.n, 0) AS missing_items, coalesce(l.n, 0) AS missing_legs,
       d.done_messages, d.last_done_date
FROM keys k
JOIN done d ON d.doc_ci = upper(rtrim(k.doc_key))
LEFT JOIN items i ON i.doc_key = k.doc_key
LEFT JOIN legs l ON l.doc_key = k.doc_key
