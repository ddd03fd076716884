SELECT rtrim(import_date) AS import_date, rtrim(origin) AS origin, rtrim(status) AS status,
       count(*) AS messages
FROM integration_queue
GROUP BY 1, 2, 3
