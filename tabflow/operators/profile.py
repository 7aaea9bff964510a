"""Profiling operators: shape, nulls, rule counts, statistics, modes, box plots, correlations.

The number of table scans does not grow with the number of columns: per-column counts
are aggregate expressions inside a single ``agg``, and the one-row result is unpivoted
with ``inline`` over a literal array of structs (no join, no driver loop); wider figures
are aggregated over unpivoted (field, value) rows.
Distribution figures (modes, exact quantiles, whiskers) come from one value histogram
per field, built by a map-side combined ``groupBy(field, value)``; the histogram holds
one row per distinct value, so the per-field work afterwards is bounded by the number
of distinct values, not by the number of rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions import rule_condition, rule_name
from tabflow.operators.clean import any_null, null_count


def _inline(structs: Sequence[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the table's row count."""
    meta = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(_inline(meta), "row_count")


def null_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null cells per column, plus a ``*`` row with the total over all columns."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0)).cast("bigint")
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells")) for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("*").alias("column_name"), total.alias("null_cells")))
    return counts.select(_inline(rows))


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Rows matching each named rule (non-null field and the comparison holds)."""
    counts = df.agg(*[F.count_if(F.coalesce(rule_condition(r), F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(rule_name(r)).alias("rule"), F.col(f"_r{i}").alias("rows")) for i, r in enumerate(rules)]
    return counts.select(_inline(rows))


def long_values(df: DataFrame, fields: Sequence[str], value_name: str = "value") -> DataFrame:
    """Unpivot ``fields`` to (field, value) rows; all fields must share one type."""
    return df.select(_inline([F.struct(F.lit(f).alias("field"), F.col(f).alias(value_name)) for f in fields]))


def label_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows per (field, label value), null labels included."""
    return long_values(df, fields, "label").groupBy("field", "label").agg(F.count(F.lit(1)).alias("rows"))


def summary_statistics(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per field, nulls ignored.

    The fields are unpivoted to (field, value) and aggregated by field: five aggregates
    over a handful of groups, which whole-stage code generation compiles. (One wide
    aggregate of five figures per field has more outputs than code generation accepts and
    would run interpreted.) Every field gets a row; one without values has n = 0 and null
    figures.
    """
    v = F.col("value")
    return long_values(df, fields).groupBy("field").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )


def value_histogram(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, value, rows) for every non-null value of every field."""
    return (
        long_values(df, fields)
        .where(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def modes(histogram: DataFrame) -> DataFrame:
    """Every value whose count equals its field's highest count (ties kept)."""
    w = Window.partitionBy("field")
    return histogram.withColumn("_top", F.max("rows").over(w)).where(F.col("rows") == F.col("_top")).drop("_top")


def _fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"iqr": iqr}).withColumns(
        {"lower_fence": F.col("q1") - 1.5 * F.col("iqr"), "upper_fence": F.col("q3") + 1.5 * F.col("iqr")}
    )


def _whiskers(values: DataFrame, fences: DataFrame, weight: Column) -> DataFrame:
    """Whiskers and outlier counts of (field, value[, rows]) against per-field fences."""
    v = F.col("value")
    inside_low = v >= F.col("lower_fence")
    inside_high = v <= F.col("upper_fence")
    return (
        values.join(F.broadcast(fences.select("field", "lower_fence", "upper_fence")), "field")
        .groupBy("field")
        .agg(
            F.min(F.when(inside_low, v)).alias("lower_whisker"),
            F.max(F.when(inside_high, v)).alias("upper_whisker"),
            F.sum(F.when(~inside_low | ~inside_high, weight).otherwise(0)).cast("bigint").alias("outliers"),
        )
    )


def box_plot_statistics(histogram: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Exact box-plot figures per field from its value histogram.

    Quantile p interpolates linearly at 0-based position (n - 1) p of the sorted values.
    The value at a rank is the smallest value whose running count exceeds the rank, found
    with a running sum over the (small) histogram. Whiskers are the extreme values inside
    the 1.5 IQR fences; outliers count the values outside them. A field without values
    gives nulls and zero counts.
    """
    w = Window.partitionBy("field")
    h = histogram.withColumns({
        "_cum": F.sum("rows").over(w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("rows").over(w),
    })
    aggs = [F.first("_n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("_n") - 1) * p
        aggs += [
            F.min(F.when(F.col("_cum") > F.floor(pos), F.col("value"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("value"))).alias(f"_{name}_hi"),
            F.first(pos - F.floor(pos)).alias(f"_{name}_frac"),
        ]
    q = h.groupBy("field").agg(*aggs).select(
        "field", "n",
        *[(F.col(f"_{m}_lo") + (F.col(f"_{m}_hi") - F.col(f"_{m}_lo")) * F.col(f"_{m}_frac")).cast("double").alias(m)
          for m in ("q1", "median", "q3")],
    )
    fences = _fences(q)
    whiskers = _whiskers(histogram, fences, F.col("rows"))
    return _complete_box(histogram.sparkSession, fences.join(whiskers, "field", "left"), fields)


def approx_box_plot_statistics(df: DataFrame, fields: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Box-plot figures from approximate quartiles (``percentile_approx``), for large inputs.

    Each quartile is a value of the field whose rank is within n / ``accuracy`` of the
    exact rank. Pass one merges the quartile sketches map-side; its result, three numbers
    per field, comes to the driver, and pass two computes whiskers and outlier counts of
    all fields in one aggregation with the fences as literals (no unpivot, no join).
    """
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.count(f).alias(f"_n{i}"),
                 F.percentile_approx(F.col(f), [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}")]
    rows = [
        F.struct(F.lit(f).alias("field"), F.col(f"_n{i}").alias("n"),
                 F.col(f"_q{i}")[0].cast("double").alias("q1"), F.col(f"_q{i}")[1].cast("double").alias("median"),
                 F.col(f"_q{i}")[2].cast("double").alias("q3"))
        for i, f in enumerate(fields)
    ]
    spark = df.sparkSession
    fences = _fences(df.agg(*aggs).select(_inline(rows)))
    stats = {r["field"]: r for r in fences.collect()}
    second = []
    for i, f in enumerate(fields):
        lo, hi = stats[f]["lower_fence"], stats[f]["upper_fence"]
        if lo is None:
            continue
        v = F.col(f)
        second += [F.min(F.when(v >= lo, v)).alias(f"_lw{i}"), F.max(F.when(v <= hi, v)).alias(f"_uw{i}"),
                   F.count_if((v < lo) | (v > hi)).alias(f"_o{i}")]
    w = df.agg(*second).collect()[0] if second else None
    out = []
    for i, f in enumerate(fields):
        r = stats[f]
        has = r["lower_fence"] is not None
        out.append((f, r["n"], r["q1"], r["median"], r["q3"], r["iqr"], r["lower_fence"], r["upper_fence"],
                    w[f"_lw{i}"] if has else None, w[f"_uw{i}"] if has else None, w[f"_o{i}"] if has else 0))
    schema = ("field string, n bigint, q1 double, median double, q3 double, iqr double, lower_fence double, "
              "upper_fence double, lower_whisker int, upper_whisker int, outliers bigint")
    return spark.createDataFrame(out, schema)


def _complete_box(spark, stats: DataFrame, fields: Sequence[str]) -> DataFrame:
    # Fields without a single value still get a row (n = 0, zero outliers).
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    out = names.join(stats, "field", "left")
    return out.select(
        "field",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3", "iqr", "lower_fence", "upper_fence")],
        F.col("lower_whisker").cast("int").alias("lower_whisker"),
        F.col("upper_whisker").cast("int").alias("upper_whisker"),
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def _gram_sums(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: the Gram blocks XtX, XtM, QtM and MtM summed over all rows.

    X holds the values (null as 0), Q their squares and M the non-null flags, so for a
    pair (a, b): MtM[a, b] is the number of rows where both are set, XtM[a, b] the sum of
    a over those rows, QtM[a, b] the sum of a squared, and XtX[a, b] the sum of a * b.
    Every task reduces its Arrow batches to one partial sum with numpy matrix products
    (a map-side pre-aggregation: one small array per task leaves it), and the partial
    arrays are added element-wise by ``Summarizer.sum`` in the JVM. Sums of integer
    products are exact in double precision up to 2^53.
    """
    import numpy as np
    import pandas as pd
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    names = [f"_x{i}" for i in range(len(fields))]

    def partial_sums(batches):
        acc = None
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            blocks = (x0.T @ x0, x0.T @ m, (x0 * x0).T @ m, m.T @ m)
            part = np.concatenate([b.ravel() for b in blocks])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pd.DataFrame({"g": [acc]})

    values = df.select(*[F.col(f).cast("double").alias(n) for f, n in zip(fields, names)])
    # A row of zeros, so that an empty table has sums too.
    zeros = df.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), 4 * len(fields) ** 2).alias("g"))
    parts = values.mapInPandas(partial_sums, "g array<double>").union(zeros)
    return parts.select(vector_to_array(Summarizer.sum(array_to_vector(F.col("g")))).alias("g"))


def pearson(df: DataFrame, pairs: Sequence[tuple[str, str]], with_n: bool = True) -> DataFrame:
    """Pearson r per pair over rows where both are non-null; null for n < 2 or zero variance.

    From the pairwise sums n, sa, sb, saa, sbb, sab:
    r = (n sab - sa sb) / sqrt((n saa - sa^2) (n sbb - sb^2)), with ``try_divide`` so a
    constant column gives null instead of an error.
    """
    fields = sorted({f for p in pairs for f in p}, key=lambda f: [a for p in pairs for a in p].index(f))
    k = len(fields)
    idx = {f: i for i, f in enumerate(fields)}
    g = _gram_sums(df, fields)
    # One literal for all pairs: a column expression for each would take seconds to build.
    listed = json.dumps([{"col_a": a, "col_b": b, "i": idx[a], "j": idx[b]} for a, b in pairs])
    pair_rows = F.from_json(F.lit(listed), "array<struct<col_a string, col_b string, i int, j int>>")
    out = g.select("g", F.inline(pair_rows))
    block = k * k

    def at(offset: int, i: str, j: str):
        return F.element_at(F.col("g"), (F.lit(offset) + F.col(i) * k + F.col(j) + 1).cast("int"))

    n = at(3 * block, "i", "j")
    sa, sb = at(block, "i", "j"), at(block, "j", "i")
    saa, sbb = at(2 * block, "i", "j"), at(2 * block, "j", "i")
    sab = at(0, "i", "j")
    cov = n * sab - sa * sb
    va, vb = n * saa - sa * sa, n * sbb - sb * sb
    r = F.when((n >= 2) & (va > 0) & (vb > 0), F.try_divide(cov, F.sqrt(va * vb)))
    cols = [F.col("col_a"), F.col("col_b")]
    if with_n:
        cols.append(n.cast("bigint").alias("n"))
    return out.select(*cols, r.alias("r"))


def pearson_of_few(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Like ``pearson``, from built-in aggregates: the faster way for a handful of pairs."""
    sums = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        parts = {"n": F.count(x), "a": F.sum(x), "b": F.sum(y), "aa": F.sum(x * x), "bb": F.sum(y * y), "ab": F.sum(x * y)}
        sums += [v.alias(f"{name}{k}") for name, v in parts.items()]
    rows = []
    for k, (a, b) in enumerate(pairs):
        n, sa, sb, saa, sbb, sab = (F.col(f"{name}{k}") for name in ("n", "a", "b", "aa", "bb", "ab"))
        va, vb = n * saa - sa * sa, n * sbb - sb * sb
        r = F.when((n >= 2) & (va > 0) & (vb > 0), (n * sab - sa * sb) / F.sqrt(va * vb))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.alias("n"), r.alias("r")))
    return df.agg(*sums).select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``fields`` (both orders computed from the same sums).

    The diagonal is 1 for a field with non-zero variance (and two or more values), else null.
    """
    pairs = [(a, b) for a in fields for b in fields]
    out = pearson(df, pairs, with_n=False)
    return out.withColumn("r", F.when(F.col("col_a") == F.col("col_b"),
                                      F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r")))


def strong_pairs(matrix: DataFrame, fields: Sequence[str], threshold: float = 0.70) -> DataFrame:
    """Pairs in field order (upper triangle, no diagonal) with signed r above ``threshold``."""
    pos = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f), F.lit(i))])
    return matrix.where((pos[F.col("col_a")] < pos[F.col("col_b")]) & (F.col("r") > threshold))


def incomplete_rows(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with a null among ``fields``, with the number of null fields."""
    return df.where(any_null(fields)).select(*keep, null_count(fields).alias("n_null_fields"))


def chi_square_tail(chi2: float, dof: int) -> float:
    """The probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``chi2``, as a finite sum."""
    if chi2 <= 0:
        return 1.0
    half, odd = chi2 / 2, dof % 2
    terms = (math.exp((i + odd / 2) * math.log(half) - half - math.lgamma(i + 1 + odd / 2)) for i in range(dof // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def association_tests(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Chi-square test of independence between each field's values and a 0/1 label.

    A field counts over the ``n`` rows where both are set. With fewer than two values or
    labels there is nothing to test and the figures are null. One pass counts the labels of every
    value of every field; the rest works on those counts.
    """
    cells = df.where(F.col(label).isNotNull()).select(F.col(label).alias("_label"), _inline([F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    counts = cells.where(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count_if(F.col("_label") == 1).cast("double").alias("ones"), F.count_if(F.col("_label") == 0).cast("double").alias("zeros"))
    whole = Window.partitionBy("field")
    seen = counts.withColumns({"n1": F.sum("ones").over(whole), "n0": F.sum("zeros").over(whole)})
    share, size = F.col("n1") / (F.col("n1") + F.col("n0")), F.col("ones") + F.col("zeros")
    # Both cells of a value are as far from what is expected, on either side of it.
    apart = F.when((F.col("n1") > 0) & (F.col("n0") > 0), F.pow(F.col("ones") - size * share, F.lit(2)) / (size * share * (1 - share)))
    tests = seen.groupBy("field").agg(F.sum(size).cast("bigint").alias("n"), F.sum(apart).alias("chi2"), (F.count("*") - 1).cast("int").alias("dof"))
    tail = F.udf(lambda chi2, dof: None if chi2 is None or not dof else chi_square_tail(chi2, dof), "double")
    tested = (F.col("dof") > 0) & F.col("chi2").isNotNull()
    named = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return named.join(tests, "field", "left").select(
        "field", F.coalesce("n", F.lit(0)).alias("n"), F.when(tested, F.col("chi2")).alias("chi2"), F.when(tested, F.col("dof")).alias("dof"),
        tail("chi2", "dof").alias("p_value"), F.when(tested, F.sqrt(F.col("chi2") / F.col("n"))).alias("cramers_v"))
