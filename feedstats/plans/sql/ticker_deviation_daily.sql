WITH {{all_messages}},
compared AS (
    SELECT *, number <= 0 OR abs(number - hour_median) > abs(hour_median) * 0.1 AS is_implausible
    FROM (SELECT *, median(number) OVER (PARTITION BY date_trunc('hour', arrival_time)) AS hour_median FROM rates)
)
SELECT
    day,
    msg_key,
    count(*) AS rates,
    count(*) FILTER (is_implausible) AS implausible,
    avg(number / hour_median - 1) FILTER (NOT is_implausible) AS bias
FROM compared
GROUP BY day, msg_key
