"""Persist the multi-swipe rule in table metadata so that every job cleans the table consistently."""

from dataclasses import asdict

from cardsieve.operators.cleaning import DEFAULT_SWIPE_RULE, SwipeRule
from cardsieve.sources.store import Update, Version

_SWIPE_RULE_KEY = "swipe_rule"


def save_rule(update: Update, rule: SwipeRule) -> None:
    update.notes[_SWIPE_RULE_KEY] = asdict(rule)


def saved_rule(version: Version) -> SwipeRule:
    """Return the rule used to clean a version's tables, or the default if none was saved."""
    params = version.notes.get(_SWIPE_RULE_KEY)
    return (
        SwipeRule(**params | {"keys": tuple(params["keys"])})
        if params
        else DEFAULT_SWIPE_RULE
    )


def resolve_rule(version: Version, requested_rule: SwipeRule | None) -> SwipeRule:
    """Return the rule for an incremental update. It must match the saved rule, if there is one."""
    rule = requested_rule or saved_rule(version)
    if _SWIPE_RULE_KEY in version.notes and rule != saved_rule(version):
        store_path = version.root.path()
        raise ValueError(
            f"{store_path} was cleaned by {saved_rule(version)}, not by {rule}."
        )
    return rule
