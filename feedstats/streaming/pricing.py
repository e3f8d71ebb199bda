"""Persists the latest exchange rate across micro-batches and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedstats.functions.arrival import last_by_arrival, seq_field
from feedstats.operators.messages import filter_by_feed
from feedstats.schemas import RATE
from feedstats.streaming.job import MicroBatch


def carry_forward_rates(batch: MicroBatch) -> DataFrame:
    """Return the batch's rates plus the latest prior rate, and save the latest of these for the next batch.

    With that one extra row, the per-batch as-of join gives the same result as a join over the full history.
    """
    batch_rates_df = filter_by_feed(batch.rows, RATE).select(
        "arrival_time", "seq", "number"
    )
    rates_df = batch_rates_df.unionByName(
        batch.carried(
            f"arrival_time timestamp_ntz, {seq_field(batch_rates_df)}, number double"
        )
    )
    batch.carry(
        rates_df.agg(last_by_arrival("number").alias("last"))
        .filter("last IS NOT NULL")
        .select("last.*")
    )
    return rates_df.withColumn("feed", lit(RATE))
