WITH ${items}
SELECT branch, direction, status, message, count(*) AS rows,
       count(DISTINCT (doc_key, item_no)) AS items
FROM reconciled
GROUP BY branch, direction, status, message
