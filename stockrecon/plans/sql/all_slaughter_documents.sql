WITH ${slaughter}
SELECT DISTINCT doc_key FROM slaughter_report
