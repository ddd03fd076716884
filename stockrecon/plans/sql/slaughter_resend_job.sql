WITH ${slaughter}, ${worklist}
SELECT *, CAST(NULL AS INTEGER) AS first_arg, CAST(NULL AS TIMESTAMP) AS event_time,
       CAST(NULL AS VARCHAR) AS operation
FROM worklist
