WITH {{all_messages}},
placed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM valid),
{{summaries}}
SELECT * FROM summary_report
