"""Read-only reporting on the saved outputs of a workspace's stages."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsieve.operators.histograms import amount_histogram, swipe_gap_histogram
from cardsieve.plans.workspace import TRANSACTIONS, Workspace

log = logging.getLogger(__name__)

SAVED_RUN = "saved_run"
CHARTS = {"amount": amount_histogram, "swipe_gap": swipe_gap_histogram}


def report_stages(workspace: Workspace) -> DataFrame:
    """Return amount and swipe-gap histograms for the latest committed `loaded` and `clean` tables.

    The result has one row per `stage`, `chart` and bin, with the table's `n_rows` and `n_cols`.
    `saved_run` is the stage version that was read.
    """
    versions = {
        stage: getattr(workspace, stage).latest() for stage in ("loaded", "clean")
    }
    for stage, version in versions.items():
        if TRANSACTIONS not in version.tables:
            raise FileNotFoundError(
                f"The stage '{stage}' has no complete table to report on."
            )
        log.info("Reporting on saved run %d of the stage '%s'.", version.number, stage)

    histograms = []
    for stage, version in versions.items():
        transactions = version.read(TRANSACTIONS)
        metadata_cols = (
            lit(version.notes["n_rows"]).cast("bigint").alias("n_rows"),
            lit(len(transactions.columns)).alias("n_cols"),
            lit(version.number).alias(SAVED_RUN),
        )
        for chart, histogram_fn in CHARTS.items():
            key_cols = lit(stage).alias("stage"), lit(chart).alias("chart")
            histograms.append(
                histogram_fn(transactions).select(*key_cols, "*", *metadata_cols)
            )
    return reduce(DataFrame.union, histograms)
