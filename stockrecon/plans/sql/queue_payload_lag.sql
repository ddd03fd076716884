WITH ${queue},
dated AS (
    SELECT record_no,
           list_filter(regexp_extract_all(payload_text, '"data":"([0-9]{8})"', 1),
                       lambda d: try_strptime(d, '%Y%m%d') IS NOT NULL)[1] AS payload_day,
           rtrim(import_date) AS import_text
    FROM queue_text
),
parsed AS (
    SELECT record_no,
           CAST(try_strptime(payload_day, '%Y%m%d') AS DATE) AS payload_date,
           CASE WHEN regexp_full_match(import_text, '[0-9]{8}')
                THEN CAST(try_strptime(import_text, '%Y%m%d') AS DATE) END AS import_date
    FROM dated
)
SELECT record_no, payload_date, import_date, CAST(import_date - payload_date AS INTEGER) AS lag_days
FROM parsed
WHERE payload_date IS NOT NULL AND import_date IS NOT NULL
