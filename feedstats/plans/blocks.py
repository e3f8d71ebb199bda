"""Reports on blocks and their miners."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    max_by,
    min_by,
    to_date,
    trim,
)

from feedstats.folders import materialize
from feedstats.functions.arrival import (
    arrival_sort_key,
    first_by_arrival,
    last_by_arrival,
    arrival_struct,
)
from feedstats.functions.clock import HOUR, floor_time, explode_periods, seconds_between
from feedstats.operators.dedup import deduplicate_blocks
from feedstats.operators.groups import salted_join
from feedstats.operators.messages import filter_by_feed
from feedstats.operators.ordered import Slicer, with_preceding_aggregates
from feedstats.operators.pricing import price_blocks
from feedstats.schemas import BLOCK, RATE, TRANSACTION
from feedstats.sources.tables import InputTables


def priced_blocks(inputs: InputTables) -> DataFrame:
    """Return every valid block message with its reward priced at the latest rate as of its arrival."""
    return price_blocks(
        inputs.valid(BLOCK), inputs.valid(RATE), inputs.slicer(BLOCK, RATE)
    )


def block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's reward in coins and in euro, using the latest rate at or before its arrival."""
    return priced_blocks(InputTables(spark, data_dir)).selectExpr(
        "seq",
        "found_by",
        "block_reward",
        "block_reward_euro",
        "time_text AS block_timestamp",
    )


def block_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block hashes that were announced with more than one combination of miner and reward."""
    variants = (
        InputTables(spark, data_dir)
        .valid(BLOCK)
        .filter(col("hash_text").isNotNull())
        .groupBy(col("hash_text").alias("block_hash"), "found_by", "number")
        .agg(
            count("*").alias("messages"),
            first_by_arrival().alias("first"),
            last_by_arrival().alias("last"),
        )
    )
    return (
        variants.groupBy("block_hash")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("variants"),
            F.min("number").alias("min_reward"),
            F.max("number").alias("max_reward"),
            min_by("found_by", "first").alias("first_found_by"),
            max_by("found_by", "last").alias("last_found_by"),
        )
        .filter(col("variants") > 1)
    )


def block_interval_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time and transaction totals since the previous block, for each block's first announcement.

    A block and the transactions in its interval share the same previous block, which serves as the grouping key.
    """
    inputs = InputTables(spark, data_dir)
    columns = ("feed", "seq", "arrival_time")
    blocks = deduplicate_blocks(inputs.valid(BLOCK)).select(
        *columns, arrival_struct().alias("block")
    )
    events = (
        inputs.valid(TRANSACTION)
        .select(*columns, "number")
        .unionByName(blocks, allowMissingColumns=True)
    )
    slicer = inputs.slicer(TRANSACTION, BLOCK)
    return (
        with_preceding_aggregates(
            events, slicer, maxima={"opener": col("block")}, contributors=blocks
        )
        .groupBy(
            col("opener.seq").alias("opener_seq"),
            col("opener.arrival_time").alias("opened"),
        )
        .agg(
            F.max("block.seq").alias("seq"),
            F.max("block.arrival_time").alias("arrival_time"),
            count("number").alias("nb_transaction"),
            coalesce(F.sum("number"), lit(0.0)).alias("total_amount"),
        )
        .filter(col("seq").isNotNull())
        .select(
            "seq",
            "arrival_time",
            seconds_between("opened", "arrival_time").alias("interval_seconds"),
            "nb_transaction",
            "total_amount",
        )
    )


def block_wait_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly wait times from a transaction to the next new block, a lower bound on settlement time.

    Transactions after the last block count as ``waiting`` and are excluded from the mean and maximum wait.
    """
    inputs = InputTables(spark, data_dir)
    columns = ("feed", "seq", "arrival_time")
    blocks = deduplicate_blocks(inputs.valid(BLOCK)).select(
        *columns, col("arrival_time").alias("found")
    )
    events = (
        inputs.valid(TRANSACTION)
        .select(*columns)
        .unionByName(blocks, allowMissingColumns=True)
    )
    # Reverse the sort order so that the preceding aggregate covers blocks that arrived after the transaction.
    slicer = Slicer.fit(
        inputs.raw(TRANSACTION, BLOCK), arrival_sort_key(backwards=True)
    )
    wait_seconds = seconds_between("arrival_time", "next_block")
    return (
        filter_by_feed(
            with_preceding_aggregates(
                events, slicer, minima={"next_block": col("found")}, contributors=blocks
            ),
            TRANSACTION,
        )
        .groupBy(floor_time("arrival_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("nb_transaction"),
            count_if(wait_seconds.isNull()).alias("waiting"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )


def miner_streaks(spark: SparkSession, data_dir: str, at_least: int = 2) -> DataFrame:
    """Find streaks of consecutive blocks from one miner. Long streaks suggest block withholding or majority control.

    Only first announcements count. Miner names must match exactly, and blocks without one belong to no streak.
    """
    deduplicated_blocks = deduplicate_blocks(InputTables(spark, data_dir).valid(BLOCK))
    blocks = materialize(
        deduplicated_blocks.select("feed", "seq", "arrival_time", "found_by"), "blocks"
    )
    slicer = Slicer.by_arrival(blocks)
    numbered_blocks = materialize(
        with_preceding_aggregates(blocks, slicer, sums={"all_before": lit(1)}),
        "numbered-blocks",
    )
    blocks_with_miner = numbered_blocks.filter(col("found_by") != "")
    # Gaps and islands: the number of earlier blocks from other miners is constant within a streak.
    return (
        with_preceding_aggregates(
            blocks_with_miner, slicer, by=["found_by"], sums={"own_before": lit(1)}
        )
        .groupBy("found_by", (col("all_before") - col("own_before")).alias("run"))
        .agg(
            count("*").alias("blocks"),
            first_by_arrival().alias("first"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .filter(col("blocks") >= at_least)
        .selectExpr(
            "first.seq",
            "found_by",
            "blocks",
            "first.arrival_time AS first_arrival",
            "last_arrival",
        )
    )


def miner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank miners per day and month by the number of blocks they announced first, and total their rewards."""
    inputs = InputTables(spark, data_dir)
    blocks = price_blocks(
        deduplicate_blocks(inputs.valid(BLOCK)),
        inputs.valid(RATE),
        inputs.slicer(BLOCK, RATE),
    )
    period_keys = ["grain", "period_start"]
    miner_totals = (
        blocks.select("*", explode_periods("arrival_time", "day", "month"))
        .groupBy(*period_keys, "found_by")
        .agg(
            count("*").alias("blocks"),
            F.sum("block_reward").alias("reward"),
            F.sum("block_reward_euro").alias("reward_euro"),
        )
    )
    miner_totals = materialize(miner_totals, "miners")
    return salted_join(
        miner_totals,
        _compute_score_rankings(miner_totals, period_keys),
        [*period_keys, "blocks"],
        ["found_by"],
    ).selectExpr(
        "grain",
        "date(period_start) AS period_start",
        "found_by",
        "blocks",
        "reward",
        "reward_euro",
        "blocks / all_blocks AS block_share",
        "int(miners_ahead + 1) AS place",
    )


def miner_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mining concentration. Miner names are trimmed and lowercased before grouping.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares). ``majority_miners`` is the
    minimum number of miners that together found more than half of the blocks.
    """
    miner_totals = (
        deduplicate_blocks(InputTables(spark, data_dir).valid(BLOCK))
        .select(
            to_date("arrival_time").alias("day"), lower(trim("found_by")).alias("miner")
        )
        .filter(col("miner") != "")
        .groupBy("day", "miner")
        .agg(count("*").alias("blocks"))
    )
    shares = _compute_score_rankings(miner_totals, ["day"]).selectExpr(
        "*",
        "blocks / all_blocks AS share",
        # Number of tied miners needed to exceed half of the blocks, after counting higher-ranked miners.
        "IF(blocks_ahead * 2 > all_blocks, 0, least(tied, (all_blocks DIV 2 - blocks_ahead) DIV blocks + 1)) AS needed",
    )
    return shares.groupBy("day").agg(
        F.max("all_blocks").alias("blocks"),
        F.sum("tied").alias("miners"),
        F.max("share").alias("top_share"),
        F.sum(col("tied") * F.pow("share", 2)).alias("concentration"),
        F.sum("needed").cast("int").alias("majority_miners"),
    )


def _compute_score_rankings(
    miner_totals: DataFrame, period_keys: list[str]
) -> DataFrame:
    """For each period and ``blocks`` value, count the tied miners and total the higher-ranked miners and their blocks.

    A period with n blocks has fewer than sqrt(2n) distinct block counts, so ranking those avoids sorting all miners.
    """
    period_window = Window.partitionBy(*period_keys)
    preceding_window = period_window.orderBy(desc("blocks")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tied_blocks = col("blocks") * col("tied")
    return (
        miner_totals.groupBy(*period_keys, "blocks")
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "miners_ahead": coalesce(F.sum("tied").over(preceding_window), lit(0)),
                "blocks_ahead": coalesce(
                    F.sum(tied_blocks).over(preceding_window), lit(0)
                ),
                "all_blocks": F.sum(tied_blocks).over(period_window),
            }
        )
    )
