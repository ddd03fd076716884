WITH ${checks}
SELECT record_no, doc_key, note FROM blocking
