WITH ${queue}
SELECT record_no, status, response_text, payload_text, import_date, import_time, origin,
       interface, branch
FROM queue_text
WHERE rtrim(import_date) = '${day}' AND rtrim(import_time) >= '${cancel_from}'
  AND NOT contains(payload_text, '${keep_token}') AND rtrim(origin) = '${origin}'
  AND rtrim(status) = '1'
