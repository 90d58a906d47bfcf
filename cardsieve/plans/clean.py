"""Stage 2: build the clean table from the loaded table."""

import logging

from cardsieve.functions.times import TIME_FORMATS
from cardsieve.operators.cleaning import SwipeRule, deduplicate
from cardsieve.operators.instruments import accounts_per_instrument
from cardsieve.operators.parsing import malformed_rows
from cardsieve.plans.rules import save_rule, saved_rule
from cardsieve.plans.workspace import (
    QUARANTINE,
    SOURCE_VERSION,
    TRANSACTIONS,
    Workspace,
)

log = logging.getLogger(__name__)

INSTRUMENTS = "instruments"


def run_clean(workspace: Workspace, rule: SwipeRule | None = None) -> None:
    """Clean the latest committed loaded table. `rule` defaults to the previous run's rule.

    Saves `transactions`, rows with malformed timestamps as `quarantine`, and the accounts per
    payment card as `instruments`. The instrument check is informational and removes no rows.
    """
    rule = rule or saved_rule(workspace.clean.latest())
    source_version = workspace.loaded.latest()
    loaded_df = source_version.read(TRANSACTIONS)
    with workspace.clean.update() as update:
        update.replace(TRANSACTIONS, deduplicate(loaded_df, rule))
        update.replace(QUARANTINE, malformed_rows(loaded_df, TIME_FORMATS))
        clean_df = update.read(TRANSACTIONS)
        update.replace(INSTRUMENTS, accounts_per_instrument(clean_df))
        save_rule(update, rule)
        update.notes[SOURCE_VERSION] = source_version.number
        update.notes.update(
            n_input=source_version.notes["n_rows"], n_rows=clean_df.count()
        )
    log.info("Cleaning kept %(n_rows)d of %(n_input)d rows.", update.notes)
