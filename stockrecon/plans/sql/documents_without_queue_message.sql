WITH ${queue},
named AS (
    SELECT DISTINCT regexp_extract(payload_text, '"chave":"([^"]*)"', 1) AS doc_key
    FROM queue_text
    WHERE regexp_matches(payload_text, '"chave":"([^"]*)"')
),
documents AS (
    SELECT 'ENTRADA' AS direction, h.doc_key, rtrim(h.branch) AS source_branch, h.stock_date,
           h.move_type, m.profile
    FROM inbound_header h JOIN move_type m ON m.move_type = h.move_type
    WHERE rtrim(m.integrates) = 'S' AND rtrim(h.branch) IN ('210', '220', '280', '510')
    UNION ALL
    SELECT 'SAIDA', h.doc_key, rtrim(h.branch), h.stock_date, h.move_type, m.profile
    FROM outbound_header h JOIN move_type m ON m.move_type = h.move_type
    WHERE rtrim(m.integrates) = 'S' AND rtrim(h.branch) IN ('210', '220', '280', '510')
)
SELECT direction, doc_key,
       CASE source_branch WHEN '210' THEN '0102' WHEN '220' THEN '0103'
            WHEN '280' THEN '0104' WHEN '510' THEN '0105' END AS branch,
       stock_date, move_type, profile
FROM documents d
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.doc_key = d.doc_key)
