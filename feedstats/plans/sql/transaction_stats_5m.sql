WITH {{all_messages}},
{{arrival_summaries}}
SELECT * FROM summary_report
