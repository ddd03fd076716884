WITH ${checks}
SELECT record_no, doc_key, due_date, close_date FROM closed
