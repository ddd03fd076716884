WITH ${slaughter}
SELECT branch_label, production_date, verdict, count(*) AS rows,
       count(DISTINCT doc_key) AS documents
FROM slaughter_report
GROUP BY branch_label, production_date, verdict
