WITH ${items},
pairs AS (SELECT DISTINCT doc_key, item_no FROM reconciled WHERE status <> '8')
SELECT p.doc_key, p.item_no,
       count(*) FILTER (WHERE r.command = 'PREVIEW') AS previews,
       count(*) FILTER (WHERE r.command = 'EXECUTE') AS executions,
       arg_max_null(r.command, r.record_no) AS last_command,
       arg_max_null(r.action, r.record_no) AS last_action,
       arg_max_null(r.message, r.record_no) AS last_message
FROM pairs p
LEFT JOIN maintenance_response r
       ON upper(rtrim(r.doc_key)) = upper(rtrim(p.doc_key)) AND r.item_no = p.item_no
GROUP BY p.doc_key, p.item_no
