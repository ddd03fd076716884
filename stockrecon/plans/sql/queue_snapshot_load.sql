WITH ${queue}
SELECT record_no, rtrim(status) AS status, response_text, payload_text, import_date,
       CASE WHEN regexp_full_match(rtrim(import_date), '[0-9]{8}')
            THEN CAST(try_strptime(rtrim(import_date), '%Y%m%d') AS DATE) END AS import_day,
       import_time, rtrim(origin) AS origin, rtrim(interface) AS interface,
       rtrim(branch) AS branch, deleted
FROM queue_text
