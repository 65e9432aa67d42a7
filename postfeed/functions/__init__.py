"""Column expressions. All of them run in the JVM and work on static and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    With plain ``withColumn``, Spark inlines the expression into every filter on the column during
    predicate pushdown. Wrapping it in a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
