WITH {{all_messages}}
SELECT found_by, count(*) AS blocks, sum(number) AS reward, sum(euro) AS reward_euro, max(arrival_time) AS last_arrival
FROM first_blocks
GROUP BY found_by
