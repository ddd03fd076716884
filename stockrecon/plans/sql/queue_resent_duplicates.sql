SELECT min(record_no) AS first_record_no, count(*) AS copies,
       count(*) FILTER (WHERE rtrim(status) = '1') AS waiting_copies,
       min(import_date) AS first_import_date, max(import_date) AS last_import_date
FROM integration_queue
WHERE payload IS NOT NULL
GROUP BY payload
HAVING count(*) >= 2
