positions AS (
    SELECT consumer_group, feed, msg_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
)
