"""Codebook lookups and ordered word replacement."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode(col: Column, values: Sequence[str]) -> Column:
    """Whole-value, case-sensitive lookup: the code of ``col`` is its position in ``values``.

    Values outside the codebook (other case, added blanks, unknown words) and nulls give
    null. A CASE chain over literals compiles to a few string comparisons per row.
    """
    expr = None
    for code, value in enumerate(values):
        expr = F.when(col == F.lit(value), F.lit(code)) if expr is None else expr.when(col == F.lit(value), F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def replace_words(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace every occurrence of each word by its code, rule by rule, unanchored.

    Each rule sees the output of the previous one, so ``"none"`` becomes ``"0ne"`` under
    the yes/no rules. Null stays null.
    """
    out = col
    for word, code in rules:
        out = F.regexp_replace(out, F.lit(re.escape(word)), F.lit(code))
    return out
