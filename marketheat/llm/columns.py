"""Column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a nested lambda reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_variant() -> Column:
    """Hash ``text`` to distinguish different texts that share a ``doc_id``."""
    return F.hash("text")


def id_fold(num_folds: int) -> Column:
    """Assign a fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``; null if no id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
