WITH {{all_messages}}
SELECT seq, found_by, number AS block_reward, euro AS block_reward_euro, time_text AS block_timestamp
FROM priced
WHERE feed = 'block'
