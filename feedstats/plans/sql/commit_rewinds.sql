SELECT *, previous_offset - next_offset AS rewound
FROM (
    SELECT
        commit_id, committed_at, consumer_group, feed, msg_partition, next_offset,
        lag(next_offset) OVER (PARTITION BY consumer_group, feed, msg_partition ORDER BY committed_at, commit_id)
            AS previous_offset
    FROM (SELECT DISTINCT * FROM offset_commits)
)
WHERE next_offset < previous_offset
