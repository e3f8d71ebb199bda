WITH {{all_messages}}
SELECT
    feed,
    seq,
    row_number() OVER (ORDER BY arrival_time, list_position(['rate', 'transaction', 'block'], feed), seq) AS ordinal,
    arrival_time, number, time_text, hash_text, found_by
FROM valid
