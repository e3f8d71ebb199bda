WITH {{all_messages}},
placed AS (SELECT *, date_trunc('hour', event_time) AS window_start FROM valid),
{{summaries}}
SELECT * FROM summary_report
