WITH {{all_messages}},
{{document_report}}
SELECT * FROM document_report
