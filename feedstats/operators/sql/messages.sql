-- "deliveries" parsed and judged, and the views on the valid ones that several statements share.
texts AS (SELECT feed AS scope, seq AS id, msg_value AS text FROM deliveries),
{{members}},
feed_keys(feed, key, role) AS (
    VALUES
        ('transaction', 'transaction_total_amount', 'number'),
        ('transaction', 'transaction_timestamp', 'time'),
        ('transaction', 'transaction_hash', 'hash'),
        ('rate', 'rate', 'number'),
        ('rate', 'timestamp', 'time'),
        ('block', 'block_reward', 'number'),
        ('block', 'block_timestamp', 'time'),
        ('block', 'block_found_by', 'miner'),
        ('block', 'block_hash', 'hash')
),
fields AS (
    SELECT
        feed,
        id AS seq,
        count(*) FILTER (key <> 'block_hash') = CASE feed WHEN 'rate' THEN 2 ELSE 3 END AS has_keys,
        max(kind) FILTER (role = 'number') AS number_kind,
        max(value) FILTER (role = 'number') AS number_text,
        bool_and(kind IN ('string', 'null')) FILTER (role <> 'number') AS has_strings,
        max(value) FILTER (role = 'time') AS time_text,
        max(value) FILTER (role = 'hash') AS hash_text,
        max(value) FILTER (role = 'miner') AS found_by
    FROM members JOIN feed_keys USING (key)
    WHERE scope = feed
    GROUP BY feed, id
),
messages AS (
    SELECT
        deliveries.*,
        fields.* EXCLUDE (feed, seq),
        try_cast(number_text AS DOUBLE) AS number,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND time_text NOT LIKE '0000%'
             THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
        time_bucket(INTERVAL 5 MINUTE, arrival_time) AS arrival_window,
        arrival_time::DATE AS day,
        CASE
            WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT is_json THEN 'malformed_json'
            WHEN NOT is_object THEN 'not_object'
            WHEN has_keys IS NOT TRUE THEN 'missing_key'
            WHEN number_kind = 'null' THEN 'null_numeric'
            WHEN number_kind <> 'number' OR NOT isfinite(number) OR NOT has_strings THEN 'type_mismatch'
        END AS reason
    FROM deliveries
    JOIN shapes ON shapes.scope = deliveries.feed AND shapes.id = deliveries.seq
    LEFT JOIN fields ON fields.feed = deliveries.feed AND fields.seq = deliveries.seq
),
valid AS (SELECT * FROM messages WHERE reason IS NULL),
transactions AS (SELECT * FROM valid WHERE feed = 'transaction'),
rates AS (SELECT * FROM valid WHERE feed = 'rate'),
positive_rates AS (SELECT * FROM rates WHERE number > 0),
blocks AS (SELECT * FROM valid WHERE feed = 'block'),
ticks AS (
    SELECT arrival_time AS rate_time, seq AS rate_seq, number AS rate FROM rates
    QUALIFY row_number() OVER (PARTITION BY arrival_time ORDER BY seq DESC) = 1
),
priced AS (
    SELECT valid.*, rate_time, rate_seq, coalesce(rate, 0) AS rate, number * coalesce(rate, 0) AS euro
    FROM valid ASOF LEFT JOIN ticks ON arrival_time >= rate_time
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY arrival_window, hash_text) AS messages FROM transactions
    QUALIFY row_number() OVER (PARTITION BY arrival_window, hash_text ORDER BY arrival_time DESC, seq DESC) = 1
),
first_blocks AS (
    SELECT * FROM priced WHERE feed = 'block'
    QUALIFY hash_text IS NULL OR row_number() OVER (PARTITION BY hash_text ORDER BY arrival_time, seq) = 1
)
