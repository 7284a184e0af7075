"""Row-level expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier. CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    condition = F.lit(True)
    for name in column_names:
        condition &= column(name).isNotNull()
    return condition


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def hash_columns(column_names: Iterable[str]) -> Column:
    """Compute a SHA-256 digest of the columns to use in their place in shuffles and stream state.

    Each value is length-prefixed, so nulls and embedded separators cannot cause collisions between
    different rows.
    """
    values = (column(name).cast("string") for name in column_names)
    parts = (
        F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
        for v in values
    )
    return F.unhex(F.sha2(F.concat(*parts), 256))
