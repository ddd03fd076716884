WITH ${queue},
hits AS (
    SELECT record_no FROM queue_text
    WHERE rtrim(import_date) = '${day}' AND rtrim(import_time) >= '${cancel_from}'
      AND NOT contains(payload_text, '${keep_token}') AND rtrim(origin) = '${origin}'
      AND rtrim(status) = '1'
)
SELECT q.record_no,
       CASE WHEN q.record_no IN (SELECT record_no FROM hits) THEN 'X' ELSE q.status END AS status,
       q.response, q.payload, q.import_date, q.import_time, q.origin, q.interface, q.branch,
       q.deleted
FROM integration_queue q
