"""Run the load, clean, feature and training stages as a resumable pipeline."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, lit

from cardsieve.learning.classifier import BoostingConfig
from cardsieve.learning.validation import counts
from cardsieve.operators.calendar import Periods
from cardsieve.operators.cleaning import SwipeRule
from cardsieve.plans.clean import run_clean
from cardsieve.plans.features import run_features, saved_periods
from cardsieve.plans.rules import saved_rule
from cardsieve.plans.train import EVALUATION, run_training, saved_boosting
from cardsieve.plans.workspace import SOURCE_VERSION, TRANSACTIONS, Workspace
from cardsieve.schema import LABEL, TXN_ID

log = logging.getLogger(__name__)

STAGES = ("loaded", "clean", "features", "model")


def run_stages(
    workspace: Workspace,
    load: Callable[[Workspace], None],
    until: str = "model",
    boosting: BoostingConfig | None = None,
    rule: SwipeRule | None = None,
    periods: Periods | None = None,
) -> dict[str, bool]:
    """Run the pipeline up to and including `until`, and return whether each stage was reused.

    A stage is reused if it is complete, was built from the latest upstream version, and matches
    the requested config. An omitted config defaults to the one the stage last saved.
    """
    jobs = {
        "loaded": (lambda *_: load(workspace), None, None),
        "clean": (run_clean, rule, saved_rule),
        "features": (run_features, periods, saved_periods),
        "model": (run_training, boosting, saved_boosting),
    }
    reused, source_version = {}, None
    for stage in STAGES[: STAGES.index(until) + 1]:
        job, config, get_saved_config = jobs[stage]
        store = getattr(workspace, stage)
        version = store.latest()
        is_current = (
            version.number > 0 and version.notes.get(SOURCE_VERSION) == source_version
        )
        reused[stage] = is_current and (
            config is None or config == get_saved_config(version)
        )
        if reused[stage]:
            log.info("The stage '%s' is complete and is kept.", stage)
        else:
            job(workspace, config)
        source_version = store.latest().number
    return reused


def stage_report(workspace: Workspace, reused: Mapping[str, bool]) -> DataFrame:
    """Return row, distinct ID and fraud counts for each non-model stage in a `run_stages` result."""
    stage_summaries = (
        getattr(workspace, stage)
        .read(TRANSACTIONS)
        .agg(
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            count_distinct(TXN_ID).alias("n_ids"),
            count_if(LABEL).alias("n_fraud"),
            lit(was_reused).alias("reused"),
        )
        for stage, was_reused in reused.items()
        if stage != "model"
    )
    return reduce(DataFrame.union, stage_summaries)


def model_report(workspace: Workspace) -> DataFrame:
    """Return one row with each stage's row count and the saved model's evaluation metrics."""
    row_counts = counts(
        n_loaded=workspace.loaded.latest().notes["n_rows"],
        n_clean=workspace.clean.latest().notes["n_rows"],
        n_featured=workspace.features.latest().notes["n_rows"],
    )
    return workspace.model.read(EVALUATION).select(*row_counts, "*")
