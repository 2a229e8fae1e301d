"""Ids in half the space, for rows that move between tasks.

The marketplace's ids are 32 lower-case hex digits, which compression leaves as long as they are. As the 16
bytes that the digits stand for, they join, group and sort as before. Any other text is kept whole behind a
mark that makes it longer than 16 bytes, so the two never meet and every id is read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 32
MARK = bytes(DIGITS // 2 + 1)


def packed_id(name: str) -> Column:
    """The bytes that stand for an id."""
    digits = F.unhex(name)
    return F.when((F.length(name) == DIGITS) & (F.lower(F.hex(digits)) == F.col(name)), digits).otherwise(
        F.concat(F.lit(MARK), F.col(name).cast("binary"))
    )


def unpacked_id(name: str) -> Column:
    """The id that ``packed_id`` was given."""
    other = F.substring(name, len(MARK) + 1, 2**31 - 1).cast("string")
    return F.when(F.length(name) == DIGITS // 2, F.lower(F.hex(name))).otherwise(other)
