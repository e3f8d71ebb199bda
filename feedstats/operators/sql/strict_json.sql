-- Whether column "text" is one strict JSON value. DuckDB alone would also take NaN, Infinity and trailing commas.
coalesce(
    json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
    false
)
