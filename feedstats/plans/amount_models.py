"""Distribution models of transaction amounts. Both use a log scale, as amounts span many orders of magnitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log10, to_date

from feedstats.operators.clipping import sigma_clip_daily
from feedstats.operators.mixture import fit_mixture
from feedstats.schemas import TRANSACTION
from feedstats.session import cached, literal_frame
from feedstats.sources.tables import InputTables

_COMPONENT_SCHEMA = "component int, weight double, log_mean double, log_deviation double, messages bigint, log_likelihood double"


def amount_outlier_bounds(
    spark: SparkSession, data_dir: str, deviations: float = 2.5
) -> DataFrame:
    """Compute daily outlier bounds for positive amounts using iterative sigma clipping."""
    return sigma_clip_daily(_read_log_amounts(spark, data_dir), deviations).selectExpr(
        "day",
        "kept",
        "total - kept AS discarded",
        "rounds",
        "pow(10, lower) AS lower_amount",
        "pow(10, upper) AS upper_amount",
    )


def amount_size_classes(
    spark: SparkSession, data_dir: str, classes: int = 3
) -> DataFrame:
    """Fit a Gaussian mixture to the logs of all positive amounts, numbering its components by ascending mean."""
    with cached(_read_log_amounts(spark, data_dir).select("value")) as log_amounts:
        fit = fit_mixture(log_amounts, classes)
    components = (
        sorted(zip(fit.mixture.means, fit.mixture.deviations, fit.mixture.weights))
        if fit
        else []
    )
    rows = (
        {
            "component": component_id,
            "weight": weight,
            "log_mean": mean,
            "log_deviation": stddev,
            "messages": fit.size,
            "log_likelihood": fit.log_likelihood,
        }
        for component_id, (mean, stddev, weight) in enumerate(components, start=1)
    )
    return literal_frame(spark, rows, _COMPONENT_SCHEMA)


def _read_log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    positive_df = (
        InputTables(spark, data_dir).valid(TRANSACTION).filter(col("number") > 0)
    )
    return positive_df.select(
        to_date("arrival_time").alias("day"), log10("number").alias("value")
    )
