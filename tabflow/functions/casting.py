"""Text to integer conversion."""

from __future__ import annotations

from pyspark.sql import Column


def to_int(col: Column) -> Column:
    """A base-10 integer with optional sign and surrounding white space, else null.

    ``try_cast`` to int trims ASCII white space and rejects decimals ('3.7', '12.0'),
    exponents, hex and out-of-range values, so no regular expression is needed.
    """
    return col.try_cast("int")
