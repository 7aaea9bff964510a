"""Threshold labels."""

from __future__ import annotations

from pyspark.sql import Column


def pass_label(col: Column, threshold: int = 12) -> Column:
    """1 when the mark is at least ``threshold``, 0 below it, null when the mark is null."""
    return (col >= threshold).cast("int")
