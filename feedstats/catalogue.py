"""Registry of jobs, grouped by topic. Each takes a SparkSession and a directory of retained tables."""

from feedstats.plans import (
    amount_models,
    audits,
    blocks,
    delivery,
    estimates,
    export,
    indexing,
    ingest,
    maintenance,
    rates,
    reconcile,
    traffic_models,
    transactions,
    windows,
)
from feedstats.streaming import (
    alerts,
    event_time,
    first_seen,
    producers,
    resume,
    sliding,
    upsert,
)
from feedstats.streaming import indexing as stream_indexing

JOBS_BY_TOPIC = {
    "Streaming into the store": (
        stream_indexing.stream_feeds_to_store,
        stream_indexing.stream_transaction_stats,
        stream_indexing.stream_hourly_stats,
        stream_indexing.stream_block_stats,
        stream_indexing.stream_rate_documents,
        resume.resume_from_commits,
        resume.stream_reader_positions,
        upsert.stream_store_upsert,
    ),
    "Streaming into tables": (
        event_time.stream_event_time_stats,
        event_time.stream_window_corrections,
        event_time.stream_block_stats_event_time,
        sliding.stream_sliding_stats,
        first_seen.stream_dedup_transactions,
        first_seen.stream_miner_totals,
        producers.stream_producer_sessions,
    ),
    "Streaming alerts": (
        alerts.stream_large_transactions,
        alerts.stream_rate_jumps,
        alerts.stream_feed_silence,
        alerts.stream_reject_monitor,
        alerts.stream_frequent_hashes,
    ),
    "Documents in batch": (
        indexing.backfill_feeds_to_store,
        indexing.documents_all,
        indexing.documents_transactions,
        indexing.documents_blocks,
        indexing.documents_rates,
        indexing.document_ids,
        indexing.document_params,
        indexing.export_bulk_files,
    ),
    "Ingest": (
        ingest.ingest_transactions,
        ingest.ingest_rates,
        ingest.ingest_blocks,
        ingest.ingest_rejects,
        ingest.reject_repair_replay,
        ingest.transactions_and_rates,
        ingest.blocks_and_rates,
        ingest.feed_timeline,
        ingest.feed_archive,
    ),
    "Windows": (
        windows.transaction_stats_5m,
        windows.transaction_stats_1h,
        windows.transaction_stats_carried_rate,
        windows.tx_dedup_last,
        windows.window_last_rate,
        windows.volume_rollup,
        windows.valuation_compare_daily,
    ),
    "Transactions": (
        transactions.transactions_in_euro,
        transactions.top_transactions_daily,
        transactions.amount_histogram_daily,
        transactions.cross_window_duplicates,
        transactions.amount_revisions,
        transactions.transaction_ledger_merge,
    ),
    "Rates": (
        rates.rate_candles_hourly,
        rates.rate_time_weighted_hourly,
        rates.rate_volatility_daily,
        rates.rate_outlier_impact,
        rates.ticker_deviation_daily,
        rates.rate_smoothing,
    ),
    "Blocks and miners": (
        blocks.block_stats,
        blocks.block_conflicts,
        blocks.block_interval_activity,
        blocks.block_wait_hourly,
        blocks.miner_leaderboard,
        blocks.miner_concentration_daily,
        blocks.miner_streaks,
    ),
    "Health of the feeds": (
        audits.feed_reconciliation,
        audits.payload_key_profile,
        audits.producer_quality,
        audits.watermark_loss_profile,
        audits.resend_delay_profile,
        audits.redelivery_impact,
        delivery.offset_audit,
        delivery.consumer_lag,
        delivery.commit_rewinds,
        delivery.partition_load,
    ),
    "Upkeep of the store": (
        maintenance.store_bulk_load,
        maintenance.store_dedup_replays,
        maintenance.store_merge_worker_summaries,
        maintenance.store_reprice_blocks,
        maintenance.store_rate_retention,
        maintenance.store_dashboard_daily,
        maintenance.store_coverage_gaps,
        reconcile.reconcile_store,
        reconcile.store_mend_by_source,
        export.store_bulk_export,
        export.store_to_tables,
    ),
    "Estimates and models": (
        estimates.approx_distinct_transactions,
        estimates.approx_amount_quantiles,
        amount_models.amount_outlier_bounds,
        amount_models.amount_size_classes,
        traffic_models.window_activity_clusters,
        traffic_models.transaction_count_forecast,
        traffic_models.window_anomaly_scores,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

# Optional tables the live job can maintain alongside its documents. Each function adds one streaming query to the job.
LIVE_TABLES = {
    "large_transactions": alerts.watch_large_transactions,
    "rate_jumps": alerts.watch_rate_jumps,
    "silences": alerts.watch_silence,
    "reject_shares": alerts.watch_rejects,
    "frequent_hashes": alerts.count_frequent_hashes,
    "sessions": producers.track_producers,
    "passed": first_seen.pass_new_transactions,
    "miners": first_seen.total_miners,
    "sliding_summaries": sliding.summarise_past_hour,
    "on_time_summaries": event_time.summarise_by_event_time,
    "corrected_summaries": event_time.correct_windows,
    "priced_blocks": event_time.price_blocks_by_event_time,
    "set_aside": event_time.set_aside_mistimed,
}
