"""A row's place in its partition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id is documented to keep the row's number in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def row_in_partition() -> Column:
    """Number the rows of each partition from 0, in the order in which they pass."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
