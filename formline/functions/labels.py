"""Column helpers that turn match results into labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.common import as_col

NOT_FOUND_MESSAGE = (
    "Error: No match found for the given input. Check your team names, round, and season.. "
    "Please check your inputs."
)
"""Answer text for a fixture request that has no feature row (two dots, kept as users know it)."""


def win_label(result) -> Column:
    """1 when the result is a win, else 0; a missing result counts as 0."""
    return F.when(as_col(result) == "W", 1).otherwise(0)


def unbeaten_flag(result) -> Column:
    """True for a win or a draw; a loss or a missing result is False."""
    return F.coalesce(as_col(result).isin("W", "D"), F.lit(False))


def outcome_text(predicted) -> Column:
    """1 -> 'Win', anything else -> 'Non-Win'."""
    return F.when(as_col(predicted) == 1, "Win").otherwise("Non-Win")


def other_side(result) -> Column:
    """The same result as the other club sees it; what is neither a win nor a loss stays."""
    result = as_col(result)
    return F.when(result == "W", "L").when(result == "L", "W").otherwise(result)
