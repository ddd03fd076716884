SELECT rtrim(branch) AS branch, rtrim(interface) AS interface, count(*) AS waiting
FROM integration_queue
WHERE rtrim(status) = '1' AND rtrim(origin) = '${origin}'
GROUP BY 1, 2
