WITH {{all_messages}}
SELECT feed, seq, msg_value, reason FROM messages WHERE reason IS NOT NULL
