WITH {{all_messages}}
SELECT
    seq,
    arrival_time,
    found_by,
    time_text AS block_timestamp,
    number AS block_reward,
    hash_text AS block_hash,
    event_time
FROM blocks
