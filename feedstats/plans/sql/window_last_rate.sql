WITH {{all_messages}},
{{arrival_summaries}}
SELECT window_start, nb_transaction, nb_rate, rate, rate_seq FROM summaries
