WITH {{all_messages}}
SELECT seq, arrival_time, number AS rate, time_text AS rate_timestamp, event_time FROM rates
