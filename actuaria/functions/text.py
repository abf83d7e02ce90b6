"""Text patterns and masking expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email validity rule used by the customer expectations and quality checks.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Whole-value shapes used to discover personal data in text columns.
SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}$"
LOOSE_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$"
PHONE_PATTERN = r"^\(?\d{3}\)?[-. ]?\d{3}[-. ]?\d{4}$"
CARD_PATTERN = r"^\d{4}[-. ]?\d{4}[-. ]?\d{4}[-. ]?\d{4}$"


def digits(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def last4_digits(col: Column) -> Column:
    """Last four digits after removing non-digits (NULL stays NULL)."""
    d = digits(col)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.when(F.length(d) > 4, F.substring(d, -4, 4)).otherwise(d))


def last_chars(col: Column, n: int) -> Column:
    return F.when(F.length(col) > n, F.substring(col, -n, n)).otherwise(col)


def initial_and_stars(col: Column) -> Column:
    """First character, then one '*' for every further character."""
    return F.concat(F.substring(col, 1, 1), F.repeat(F.lit("*"), F.greatest(F.length(col) - 1, F.lit(0))))


def star_local_part(col: Column) -> Column:
    """Replace everything before the first '@' by stars; all stars without '@'."""
    pos = F.instr(col, "@")
    return (F.when(pos == 0, F.repeat(F.lit("*"), F.length(col)))
            .otherwise(F.concat(F.repeat(F.lit("*"), pos - 1), from_first_at(col))))


def from_first_at(col: Column) -> Column:
    """Text from the first '@' (inclusive); empty when there is none."""
    return F.regexp_extract(col, r"^[^@]*(@.*)$", 1)
