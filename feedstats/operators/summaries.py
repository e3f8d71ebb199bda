"""Transaction summaries per time window, in coins and in euro.

Amounts use the latest record per hash within each window, while message counts include duplicates. Euro values
use the latest rate in the window, or 0 if there is none. Transactions and rates share one DataFrame, tagged by
feed, and are aggregated together to avoid a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
)

from feedstats.functions.arrival import last_by_arrival, arrival_struct
from feedstats.functions.clock import (
    FIVE_MINUTES,
    duration,
    floor_time,
    from_instant,
    seconds_between,
)
from feedstats.operators.dedup import get_latest_per_hash
from feedstats.operators.pricing import convert_to_euro
from feedstats.schemas import RATE, TRANSACTION

SUMMARY_SCHEMA = (
    "window_start timestamp_ntz, max_amount double, max_amount_euro double, transaction_total_amount double, "
    "transaction_total_amount_euro double, nb_transaction int, transaction_timestamp string"
)


@dataclass(frozen=True)
class Windowing:
    """Tumbling windows of length ``seconds``, with boundaries shifted forward by ``offset`` seconds."""

    seconds: int = FIVE_MINUTES
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.offset < self.seconds:
            raise ValueError(
                "a window needs a positive length and an offset below that length"
            )

    def start(self, time_col: str) -> Column:
        """Return the ``window_start`` column for ``time_col``."""
        return floor_time(time_col, self.seconds, self.offset).alias("window_start")

    def over(self, time_col: str) -> Column:
        """Return the ``window`` struct for ``time_col``. A stream must group by it for its windows to close."""
        return F.window(
            time_col, f"{self.seconds} seconds", startTime=f"{self.offset} seconds"
        )


def summarise_windows(
    messages: DataFrame,
    window_spec: Windowing = Windowing(),
    time_col: str = "arrival_time",
) -> DataFrame:
    """Return one summary per window that contains a transaction or a rate. Other feeds are ignored."""
    return summarise_deduplicated(
        get_latest_per_hash(
            messages.filter(col(time_col).isNotNull()), window_spec.start(time_col)
        )
    )


def deduplicate_until_window_close(
    stream: DataFrame, window_spec: Windowing, time_col: str
) -> DataFrame:
    """Keep the latest message per window and hash in the state store, and emit them when the window closes.

    ``time_col`` must be a TIMESTAMP with a watermark. Each output micro-batch contains complete windows, so
    ``summarise_deduplicated`` can aggregate them statelessly.
    """
    deduplicated_df = get_latest_per_hash(stream, window_spec.over(time_col))
    return deduplicated_df.withColumn(
        "window_start", from_instant("window.start")
    ).drop("window")


def summarise_deduplicated(deduplicated_df: DataFrame) -> DataFrame:
    """Summarise rows that ``get_latest_per_hash`` has already deduplicated per ``window_start``."""
    return _merge_partial_aggregates(
        _to_partial_aggregates(deduplicated_df), "window_start"
    )


def summarise_sliding(
    deduplicated_df: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Summarise sliding windows from rows deduplicated by ``get_latest_per_hash`` per ``pane`` of ``slide_seconds``.

    A sliding ``window`` would replicate every hash into each overlapping window. However, a row's amount counts
    in a window if and only if its hash does not recur before that window ends. Rows are therefore pre-aggregated
    by pane and by the number of windows they contribute to, and only those partial aggregates are exploded.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    panes_per_window = window_seconds // slide_seconds
    next_pane = lead("pane").over(
        Window.partitionBy("hash_text", "feed").orderBy("pane")
    )
    window_count = least(
        lit(panes_per_window), seconds_between("pane", "again") / slide_seconds
    )
    partial_aggregates = (
        deduplicated_df.withColumn("again", next_pane)
        .groupBy("pane", "feed", window_count.alias("reach"))
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("hashes"),
            F.sum("number").alias("amount_sum"),
            F.max("number").alias("amount_max"),
            last_by_arrival("number", "time_text").alias("last"),
        )
    )
    # Each exploded row belongs to the window that ends ``step`` slides after the pane's start.
    exploded_df = partial_aggregates.withColumn(
        "step", explode(sequence(lit(1), lit(panes_per_window)))
    )
    is_latest_in_window = col("step") <= col("reach")
    windowed_df = exploded_df.withColumns(
        {
            "window_start": col("pane")
            + duration(slide_seconds) * (col("step") - panes_per_window),
            **{
                name: when(is_latest_in_window, col(name))
                for name in ("hashes", "amount_sum", "amount_max")
            },
        }
    )
    return _merge_partial_aggregates(windowed_df, "window_start")


def format_summary_report(summaries: DataFrame) -> DataFrame:
    """Select the output columns of the summary report."""
    return summaries.selectExpr(
        "window_start",
        "max_amount",
        "max_amount_euro",
        "transaction_total_amount",
        "transaction_total_amount_euro",
        "int(nb_transaction) AS nb_transaction",
        "transaction_timestamp",
    )


def _to_partial_aggregates(deduplicated_df: DataFrame) -> DataFrame:
    number = col("number")
    return deduplicated_df.withColumns(
        {
            "hashes": lit(1),
            "amount_sum": number,
            "amount_max": number,
            "last": arrival_struct("number", "time_text"),
        }
    )


def _merge_partial_aggregates(partial_aggregates: DataFrame, *window: str) -> DataFrame:
    def add_feed_filter(feed: str, aggregate_sql: str) -> str:
        return f"{aggregate_sql} FILTER (WHERE feed = '{feed}')"

    agg_exprs = {
        "nb_transaction": f"coalesce({add_feed_filter(TRANSACTION, 'sum(messages)')}, 0)",
        "nb_hash": f"coalesce({add_feed_filter(TRANSACTION, 'sum(hashes)')}, 0)",
        "nb_rate": f"coalesce({add_feed_filter(RATE, 'sum(messages)')}, 0)",
        "transaction_total_amount": f"coalesce({add_feed_filter(TRANSACTION, 'sum(amount_sum)')}, 0D)",
        "max_amount": f"greatest({add_feed_filter(TRANSACTION, 'max(amount_max)')}, 0D) + 0D",
        "last_transaction": add_feed_filter(TRANSACTION, "max(last)"),
        "last_rate": add_feed_filter(RATE, "max(last)"),
    }
    return (
        partial_aggregates.groupBy(*window)
        .agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .filter("nb_transaction > 0 OR nb_rate > 0")
        .selectExpr(
            "*",
            "IF(nb_transaction = 0, '', last_transaction.time_text) AS transaction_timestamp",
            "coalesce(last_rate.number, 0D) AS rate",
            "last_rate.seq AS rate_seq",
        )
        .withColumns(
            {
                "max_amount_euro": convert_to_euro("max_amount"),
                "transaction_total_amount_euro": convert_to_euro(
                    "transaction_total_amount"
                ),
            }
        )
        .drop("last_transaction", "last_rate")
    )
