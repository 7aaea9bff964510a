"""Document fingerprints as threshold-scaled sketches, in Spark SQL functions only.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size follows
the document's, so a short document's share in a very long one can be estimated, and the
sketch of documents put together is the union of theirs. Texts of few shingles keep their
``floor`` smallest hashes in any case. Each sketch notes the hash up to which it misses none,
so sketches made with different settings can be compared: up to where both are complete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quarter of a document's shingles: the standard error of a similarity is about 0.04 for 400 words and falls with their number.
FRACTION = 1 / 4
#: Texts of fewer shingles are compared exactly.
FLOOR = 64
LEAST, MOST = -(2**63), 2**63 - 1


def sketch(text: Column, width: int = 5, fraction: float = FRACTION, floor: int = FLOOR) -> Column:
    """``hashes``, sorted, kept of a text's distinct ``width``-word shingles, and ``edge``, the hash up to which they are complete.

    Case does not count. A text of fewer words is one shingle; null and blank texts have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    bound = LEAST + int(2**64 * fraction) - 1

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        every = F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))).otherwise(F.array().cast("array<long>"))
        return F.sort_array(F.array_distinct(every))

    def kept(every: Column) -> Column:
        below = F.slice(every, 1, F.greatest(F.size(F.filter(every, lambda h: h <= bound)), F.lit(floor)))
        return _let(below, lambda hashes: F.struct(
            F.when(F.size(hashes) == F.size(every), F.lit(MOST)).otherwise(F.greatest(F.element_at(hashes, -1), F.lit(bound))).alias("edge"), hashes.alias("hashes")))

    return _let(_let(words, hashes), kept)


def fingerprint(sketch: Column) -> Column:
    """A sketch's hashes as a string: eight bytes for each, in base64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two documents' shingles together, complete as far as both are."""
    edge = F.least(a["edge"], b["edge"])
    return F.struct(edge.alias("edge"), F.sort_array(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= edge)).alias("hashes"))


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike (1)."""
    return _estimate(a, b, lambda x, y: F.size(F.array_union(x, y)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; all of them if ``a`` is empty."""
    return _estimate(a, b, lambda x, _: F.size(x))


def _estimate(a: Column, b: Column, base) -> Column:
    def measured(pair: Column) -> Column:
        edge = F.least(pair["a"]["edge"], pair["b"]["edge"])
        x, y = (F.filter(pair[name]["hashes"], lambda h: h <= edge) for name in ("a", "b"))
        alike = (F.size(a["hashes"]) == F.size(b["hashes"])).cast("double")
        return F.when(base(x, y) == 0, alike).otherwise(F.size(F.array_intersect(x, y)) / base(x, y))

    return _let(F.struct(a.alias("a"), b.alias("b")), measured)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)
