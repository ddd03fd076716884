WITH backlog AS (
    SELECT rtrim(branch) AS branch, rtrim(interface) AS interface,
           CASE WHEN regexp_full_match(rtrim(import_date), '[0-9]{8}')
                THEN CAST(try_strptime(rtrim(import_date), '%Y%m%d') AS DATE) END AS import_day
    FROM integration_queue
    WHERE rtrim(status) = '1' AND rtrim(origin) = '${origin}'
)
SELECT branch, interface, count(*) AS waiting, min(import_day) AS oldest_import_date,
       CAST(DATE '${age_day}' - min(import_day) AS INTEGER) AS age_days,
       count(*) FILTER (WHERE import_day IS NULL) AS undated
FROM backlog
GROUP BY branch, interface
