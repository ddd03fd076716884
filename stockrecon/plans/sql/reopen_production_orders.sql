WITH ${checks}
SELECT o.record_no, o.order_no, o.branch, o.doc_key, o.target_product, o.issue_date,
       CASE WHEN c.record_no IS NOT NULL THEN '' ELSE o.due_date END AS due_date,
       CASE WHEN c.record_no IS NOT NULL THEN '' ELSE o.close_date END AS close_date,
       o.deleted
FROM production_order o
LEFT JOIN (SELECT DISTINCT record_no FROM closed) c ON c.record_no = o.record_no
