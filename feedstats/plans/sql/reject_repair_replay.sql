WITH {{all_messages}}
SELECT feed, seq, number, time_text
FROM messages
WHERE has_keys AND has_strings AND number_kind = 'string'
  AND regexp_full_match(number_text, '-?[0-9]+(\.[0-9]+)?') AND isfinite(number)
