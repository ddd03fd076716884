WITH ${queue}
SELECT record_no, status, response_text, payload_text, import_date, import_time, origin,
       interface, branch
FROM queue_text
WHERE rtrim(import_date) = '${day}' AND rtrim(import_time) >= '${monitor_from}'
  AND contains(payload_text, '${monitor_token}') AND rtrim(origin) = '${origin}'
  AND status IS NOT NULL AND rtrim(status) <> '' AND rtrim(interface) = '${interface}'
  AND rtrim(branch) = '${queue_branch}'
