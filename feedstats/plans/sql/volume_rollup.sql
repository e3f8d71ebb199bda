WITH {{all_messages}},
{{arrival_summaries}}
SELECT
    grain,
    date_trunc(grain, window_start)::TIMESTAMP AS period_start,
    count(*) AS windows,
    sum(nb_transaction)::BIGINT AS nb_transaction,
    sum(total) AS total_amount,
    sum(total * rate) AS total_amount_euro,
    max(max_amount) AS max_amount,
    max(max_amount * rate) AS max_amount_euro
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM summaries)
GROUP BY 1, 2
