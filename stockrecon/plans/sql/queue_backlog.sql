WITH ${queue}
SELECT record_no, status, response_text, payload_text, import_date, import_time, origin,
       interface, branch
FROM queue_text
WHERE rtrim(status) = '1' AND rtrim(origin) = '${origin}'
