WITH ${queue},
timed AS (
    SELECT record_no, branch, rtrim(status) AS status,
           regexp_extract(payload_text, '"chave":"([^"]*)"', 1) AS doc_key,
           CASE WHEN regexp_full_match(rtrim(import_date), '[0-9]{8}')
                 AND regexp_full_match(rtrim(import_time), '[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                THEN try_strptime(rtrim(import_date) || ' ' || left(rtrim(import_time) || ':00', 8),
                                  '%Y%m%d %H:%M:%S') END AS waiting_since
    FROM queue_text
    WHERE regexp_matches(payload_text, '"chave":"([^"]*)"')
)
SELECT DISTINCT record_no, doc_key, branch, waiting_since
FROM timed AS w
WHERE status = '1'
  AND waiting_since + INTERVAL ${limit_hours} HOUR < (SELECT max(waiting_since) FROM timed)
  AND NOT EXISTS (
      SELECT 1 FROM timed AS d
      WHERE d.status = '2' AND d.doc_key = w.doc_key AND d.waiting_since >= w.waiting_since
        AND d.waiting_since <= w.waiting_since + INTERVAL ${limit_hours} HOUR)
