WITH {{all_messages}}
SELECT
    feed, seq, arrival_time, found_by, time_text AS block_timestamp, number AS block_reward,
    hash_text AS block_hash, event_time
FROM blocks
UNION ALL BY NAME
SELECT feed, seq, arrival_time, number AS rate, time_text AS rate_timestamp, event_time FROM rates
