"""String cleaning expressions used by curation and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Trim ASCII spaces, then upper-case the first letter of each space-separated word.

    ``initcap`` splits on spaces only and lower-cases the rest with Unicode
    rules, so ``o'NEIL-mc`` becomes ``O'neil-mc``. NULL stays NULL.
    """
    return F.initcap(F.trim(_col(c)))


def clean_email(c: str | Column) -> Column:
    """Trim ASCII spaces and lower-case."""
    return F.lower(F.trim(_col(c)))


def phone_key(c: str | Column, digits: int = 9) -> Column:
    """The last ``digits`` digits of a phone number, or NULL when it has fewer."""
    only_digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(only_digits) >= digits, F.substring(only_digits, -digits, digits))


def normalize_term(c: str | Column) -> Column:
    """Lower-case, trim white space and collapse inner runs of it to one space."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " "))
