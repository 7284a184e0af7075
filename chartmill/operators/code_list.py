"""Validation of diagnosis codes against a reference list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartmill.functions.text import canonical_code
from chartmill.operators.skew import KeySet


def with_canonical_code(df: DataFrame) -> DataFrame:
    """Add `canonical_code`, leaving the original `code` column unchanged."""
    return df.withColumn("canonical_code", canonical_code("code"))


class CodeList:
    """A reference list of valid codes, taken from the `code` column of `reference_df`.

    A row is valid if the canonical form of its `code` is in the list. Reference codes are not
    normalized, so dotted, padded or lowercase entries never match. Null codes never match either.
    Every method adds a `canonical_code` column to its input.
    """

    def __init__(self, reference_df: DataFrame):
        self.codes = KeySet(reference_df.select("code"))

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows with a valid code."""
        return self.codes.inside(with_canonical_code(df), "canonical_code")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows with an invalid or null code."""
        return self.codes.outside(with_canonical_code(df), "canonical_code")

    def checked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether each row's code is valid."""
        return self.codes.mark(with_canonical_code(df), "canonical_code", flag_col)
