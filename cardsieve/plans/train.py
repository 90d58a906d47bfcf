"""Stage 4: train, evaluate and save a model from the feature table."""

import logging
from dataclasses import asdict

from pyspark.sql.functions import lit

from cardsieve.learning.classifier import PROBABILITY, STANDARD, BoostingConfig
from cardsieve.learning.model import FraudModel
from cardsieve.learning.validation import fit_holdout
from cardsieve.operators.metrics import curve_areas, with_curve_point
from cardsieve.plans.features import load_encoding
from cardsieve.plans.workspace import SOURCE_VERSION, TRANSACTIONS, Workspace
from cardsieve.schema import TXN_ID
from cardsieve.sources.store import Store, Version

log = logging.getLogger(__name__)

EVALUATION = "evaluation"
HOLDOUT_SCORES = "holdout_scores"
CURVE_POINTS = "curve_points"
AREAS = "areas"

_BOOSTING = "boosting"


def run_training(workspace: Workspace, boosting: BoostingConfig | None = None) -> None:
    """Train and evaluate on a 70/30 split of the latest committed feature table's labelled rows.

    Saves the model, its `holdout_scores` and their one-row `evaluation`. If `boosting` is omitted,
    the previous run's config is used.
    """
    boosting = boosting or saved_boosting(workspace.model.latest())
    source = workspace.features.latest()
    encoding = load_encoding(workspace.features)
    holdout = fit_holdout(source.read(TRANSACTIONS), boosting)
    with workspace.model.update() as update:
        FraudModel(encoding, holdout.classifier).save(update)
        update.replace(HOLDOUT_SCORES, holdout.scores())
        update.replace(EVALUATION, holdout.report(update.read(HOLDOUT_SCORES)))
        update.notes.update(
            {SOURCE_VERSION: source.number, _BOOSTING: asdict(boosting)}
        )


def saved_boosting(version: Version) -> BoostingConfig:
    """Return the boosting config saved with a version, or the default if there is none."""
    return (
        BoostingConfig(**version.notes[_BOOSTING])
        if _BOOSTING in version.notes
        else STANDARD
    )


def evaluate_holdout(workspace: Workspace, output_store: Store) -> None:
    """Evaluate the model's predicted probabilities from its saved holdout scores, without refitting.

    Saves each holdout row's ROC and precision-recall points as `curve_points`, and both AUCs as
    `areas`.
    """
    scores = workspace.model.read(HOLDOUT_SCORES)
    n_test = lit(scores.count()).cast("bigint").alias("n_test")
    with output_store.update() as update:
        scores_with_count = scores.select(TXN_ID, "label", n_test, PROBABILITY)
        update.replace(
            CURVE_POINTS, with_curve_point(scores_with_count, "label", PROBABILITY)
        )
        update.replace(AREAS, curve_areas(scores, "label", PROBABILITY))
    auc_metrics = output_store.read(AREAS).first().asDict()
    log.info(
        "The ROC area is %(roc_auc)s, and the precision-recall area %(pr_auc)s.",
        auc_metrics,
    )
