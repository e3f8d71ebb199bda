WITH {{all_messages}},
placed AS (SELECT *, arrival_window - INTERVAL 5 MINUTE * unnest(range(12)) AS window_start FROM valid),
{{summaries}}
SELECT * FROM summary_report
