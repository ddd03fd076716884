WITH ${slaughter}, ${worklist}
SELECT *, CAST(1 AS INTEGER) AS first_arg, TIMESTAMP '${event_time}' AS event_time,
       '15' AS operation
FROM worklist
