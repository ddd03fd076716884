WITH ${queue},
failures AS (
    SELECT rtrim(branch) AS branch, response_text AS reason, import_date,
           CASE WHEN regexp_matches(payload_text, '"chave":"([^"]*)"')
                THEN regexp_extract(payload_text, '"chave":"([^"]*)"', 1) END AS doc_key
    FROM queue_text
    WHERE rtrim(status) = '3'
),
named AS (
    SELECT regexp_extract(payload_text, '"chave":"([^"]*)"', 1) AS doc_key, record_no, status, import_date
    FROM queue_text
    WHERE regexp_matches(payload_text, '"chave":"([^"]*)"')
),
last AS (
    SELECT doc_key, arg_max_null(status, record_no) AS last_status FROM named GROUP BY doc_key
)
SELECT f.branch, f.reason, count(*) AS errors, count(DISTINCT f.doc_key) AS documents,
       count(DISTINCT f.doc_key) FILTER (WHERE rtrim(l.last_status) IS DISTINCT FROM '2') AS unresolved,
       min(f.import_date) AS first_date, max(f.import_date) AS last_date
FROM failures f LEFT JOIN last l ON l.doc_key = f.doc_key
GROUP BY f.branch, f.reason
