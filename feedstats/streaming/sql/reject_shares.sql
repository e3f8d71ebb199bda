WITH {{all_messages}}
SELECT
    feed,
    date_trunc('hour', arrival_time) AS hour_start,
    count(*) AS received,
    count(reason) AS rejected,
    rejected / received AS reject_share,
    rejected * 10 > received AS alert
FROM messages
GROUP BY 1, 2
