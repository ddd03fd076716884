WITH ${checks}
SELECT * FROM blocking
