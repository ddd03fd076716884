WITH ${checks}
SELECT * FROM closed
