WITH ${items}
SELECT DISTINCT '${branch}' AS branch, DATE '${start}' AS start_date, DATE '${end}' AS end_date,
       '${action}' AS action, 'TODOS' AS direction, 'TODOS' AS product, doc_key,
       CAST(item_no AS VARCHAR) AS item_no, '${command}' AS command
FROM reconciled WHERE status <> '8'
