WITH ${slaughter}, ${worklist}
SELECT doc_key,
       'REENVIANDO REGISTRO: ' || coalesce(doc_key, '') || '-' || coalesce("user", '') || '-'
       || coalesce(profile, '') || '-' || coalesce(event_type, '') || '-' || coalesce(text, '')
       AS line
FROM worklist
