placed AS (SELECT *, arrival_window AS window_start FROM valid),
{{summaries}}
