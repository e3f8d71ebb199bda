WITH {{all_messages}},
lines AS (SELECT day, unnest(['transaction', 'rate', 'block']) AS feed FROM (SELECT DISTINCT day FROM messages)),
tallies AS (SELECT day, feed, count(*) AS received, count(reason) AS rejected FROM messages GROUP BY ALL),
repeats AS (SELECT day, feed, sum(messages - 1) AS superseded FROM counted GROUP BY ALL),
windows AS (SELECT day, count(DISTINCT arrival_window) AS windows FROM valid WHERE feed <> 'block' GROUP BY ALL)
SELECT
    day,
    feed,
    coalesce(received, 0) AS received,
    coalesce(received - rejected, 0) AS accepted,
    coalesce(rejected, 0) AS rejected,
    coalesce(superseded, 0)::BIGINT AS superseded,
    CASE feed WHEN 'transaction' THEN coalesce(windows, 0) ELSE accepted END AS documents
FROM lines LEFT JOIN tallies USING (day, feed) LEFT JOIN repeats USING (day, feed) LEFT JOIN windows USING (day)
