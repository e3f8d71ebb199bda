WITH {{all_messages}},
{{arrival_summaries}}
SELECT
    counted.day,
    count(*) AS kept,
    sum(counted.number) AS amount,
    sum(counted.number * summaries.rate) AS euro_by_window,
    sum(euro) AS euro_by_latest,
    count(*) FILTER (summaries.rate_seq IS NULL) AS unpriced_by_window,
    count(*) FILTER (priced.rate_seq IS NULL) AS unpriced_by_latest
FROM counted JOIN priced USING (feed, seq) JOIN summaries ON window_start = counted.arrival_window
GROUP BY ALL
