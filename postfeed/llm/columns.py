"""Helpers for adding computed columns to arbitrary DataFrames without name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.functions import with_column_evaluated_once


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(name: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, overwriting columns of the same name."""
    temp_col = temp_column_name()
    temp_df = with_column_evaluated_once(df, temp_col, struct_col)
    return (
        temp_df.drop(*temp_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


class IntermediateColumns:
    """DataFrame wrapper that stores intermediate values in temporary columns."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._hidden: list[str] = []

    def let(self, expr: Column) -> Column:
        """Store a reused expression in a temporary column so that it is computed once."""
        self._hidden.append(name := temp_column_name())
        self.rows = self.rows.withColumn(name, expr)
        return F.col(name)

    def look_up(self, value: Column, lookup_df: DataFrame, join_key: str) -> Column:
        """Left join ``lookup_df`` on ``value <=> join_key`` and return the match as a struct.

        The join is null-safe and expects unique keys. Spark broadcasts the lookup table only if its
        measured size is small; otherwise it splits skewed keys.
        """
        self._hidden.append(name := temp_column_name())
        matched_row = F.col(name)
        struct_df = lookup_df.select(F.struct("*").alias(name))
        self.rows = self.rows.join(
            struct_df, value.eqNullSafe(matched_row[join_key]), "left"
        )
        return matched_row

    def result(self, **columns: Column) -> DataFrame:
        """Return the original DataFrame with ``columns`` added and temporary columns dropped."""
        struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
        return with_struct_fields(self.rows, struct_col).drop(*self._hidden)
