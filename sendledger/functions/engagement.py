"""Engagement and delivery predicates for fact rows. They never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, upper


def was_opened() -> Column:
    """Return whether the email was opened at least once."""
    return coalesce(col("n_opens") > 0, lit(False))


def was_clicked() -> Column:
    """Return whether a link in the email was clicked at least once."""
    return coalesce(col("n_clicks") > 0, lit(False))


def is_hard_bounce() -> Column:
    """Return whether delivery failed permanently."""
    return upper("badmail").eqNullSafe("HARD")


def is_soft_bounce() -> Column:
    """Return whether delivery failed temporarily."""
    return upper("badmail").eqNullSafe("SOFT")


def is_bounce() -> Column:
    """Return whether the email had a hard or soft bounce."""
    return is_hard_bounce() | is_soft_bounce()


def is_unsubscribe() -> Column:
    """Return whether the recipient unsubscribed through this email."""
    return upper("baja").eqNullSafe("SI")
