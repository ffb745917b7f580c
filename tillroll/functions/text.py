"""Text checks used by the customer gates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than @, an @, one or more non-@ characters, a
# dot, one or more non-@ characters; anchored at the start only, so anything
# may follow.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"


def is_valid_email(email: Column) -> Column:
    """True when the email matches from the start; null email is invalid."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def is_missing(text: Column) -> Column:
    """Null or exactly empty text (white space alone is not empty)."""
    return text.isNull() | (text == "")
