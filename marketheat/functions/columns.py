"""Helpers for escaping column names and controlling predicate pushdown."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quoted(name))


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``expr``.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do this for the output of a generator.
    """
    return F.explode(F.array(expr))
