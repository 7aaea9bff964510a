"""Parsing one delimited text line into fields, as native expressions.

A field separator is a ``;`` that stands outside double quotes, reading the line from
the left: a ``;`` separates when an even number of quotes precede it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

#: Stands for a separator outside quotes, with a letter after it.
MARK = "\x01"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (Windows line end)."""
    return F.regexp_replace(line, F.lit("\r\\z"), F.lit(""))


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("^" + BOM), F.lit(""))


def _all_fields(text: Column, sep: str, length: str) -> Column:
    """Whether quotes stand only around whole fields that hold no separator, as in most lines.

    ``length`` is the quantifier of what a field holds: '*' for anything, '+' for no empty field.
    """
    esc = re.escape(sep)
    field = f'(?:"[^"{esc}]{length}+"|[^"{esc}]{length}+)'
    return text.rlike(f"^{field}(?:{esc}{field})*+\\z")


def line_fields(text: Column, sep: str = ";") -> Column:
    """The unquoted fields of a line, as ``unquote_fields(split_fields(text))`` gives them.

    Where all quotes are wrapping ones they are dropped from the whole line at once, and
    where no field is empty either, the fields need no look each.
    """
    plain = F.split(F.replace(text, F.lit('"'), F.lit("")), F.lit(re.escape(sep)), -1)
    return F.when(_all_fields(text, sep, "+"), plain).when(
        _all_fields(text, sep, "*"), F.transform(plain, lambda f: F.nullif(f, F.lit("")))
    ).otherwise(unquote_fields(split_fields(text, sep)))


def split_fields(text: Column, sep: str = ";") -> Column:
    """Split on ``sep`` outside double quotes; returns the raw (still quoted) fields.

    Most lines quote only whole fields without a separator inside, and a plain split is
    then already right. In other lines the separators outside quotes are first replaced by
    a mark. The time taken grows with the line's length only, whatever it holds.
    """
    plain = F.split(text, F.lit(re.escape(sep)), -1)
    # A mark that the line holds already is told apart by the letter after it.
    parts = F.split(F.replace(text, F.lit(MARK), F.lit(f"{MARK}t")), F.lit('"'), -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(sep), F.lit(f"{MARK}s"))).otherwise(part))
    fields = F.split(F.array_join(marked, '"'), F.lit(f"{MARK}s"), -1)
    quoted = F.transform(fields, lambda f: F.replace(f, F.lit(f"{MARK}t"), F.lit(MARK)))
    return F.when(_all_fields(text, sep, "*"), plain).otherwise(quoted)


def unquote_fields(fields: Column) -> Column:
    """Drop the wrapping double quotes of each field; an empty field, quoted or not, is null."""
    return F.transform(fields, _unquote)


def _unquote(f: Column) -> Column:
    wrapped = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    value = F.when(wrapped, F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f)
    return F.nullif(value, F.lit(""))


def is_header(raw_fields: Column, names: Sequence[str]) -> Column:
    """True when the raw fields, a leading byte-order mark removed, unquote to ``names``.

    A byte-order mark is neither a quote nor a separator, so it only ever sits at the
    start of the first field.
    """
    first = F.regexp_replace(F.get(raw_fields, 0), F.lit("^" + BOM), F.lit(""))
    rest = F.slice(raw_fields, 2, len(names) - 1)
    fields = unquote_fields(F.concat(F.array(first), rest))
    # Cheap guard first: data lines fail on the size or the first name.
    guard = (F.size(raw_fields) == len(names)) & F.get(raw_fields, 0).contains(names[0])
    full = fields == F.array(*[F.lit(n) for n in names])
    return F.coalesce(F.when(guard, full), F.lit(False))
