WITH {{all_messages}},
{{on_time}},
placed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM on_time),
{{summaries}}
SELECT * FROM summary_report
