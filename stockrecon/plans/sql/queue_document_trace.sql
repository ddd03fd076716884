WITH ${queue},
named AS (
    SELECT regexp_extract(payload_text, '"chave":"([^"]*)"', 1) AS doc_key, record_no, status
    FROM queue_text
    WHERE regexp_matches(payload_text, '"chave":"([^"]*)"')
)
SELECT doc_key, count(*) AS messages,
       count(*) FILTER (WHERE rtrim(status) = '1') AS waiting,
       count(*) FILTER (WHERE rtrim(status) = '2') AS done,
       count(*) FILTER (WHERE rtrim(status) = '3') AS errors,
       max(record_no) AS last_record_no,
       arg_max_null(status, record_no) AS last_status
FROM named
GROUP BY doc_key
