WITH {{positions}},
deliveries AS (
    SELECT delivered.*
    FROM (WITH {{deliveries}} SELECT * FROM deliveries) AS delivered
    LEFT JOIN (SELECT * FROM positions WHERE consumer_group = 'stats') USING (feed, msg_partition)
    WHERE next_offset IS NULL OR msg_offset >= next_offset
),
{{messages}},
{{document_report}}
SELECT * FROM document_report
