"""Building blocks of the result SQL that states, in plain SQL over the stored tables,
what several jobs return. The SQL is DuckDB dialect and is used by the tests to check
the Spark jobs; the jobs themselves never run it.
"""

from __future__ import annotations

from tabflow import students as S

ALL_META = ", ".join(S.RECORD_META)


def q(name: str) -> str:
    return f'"{name}"'


def sql_encode(field: str, src: str | None = None) -> str:
    src = src or q(field)
    whens = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(S.CODEBOOK[field]))
    return f"CAST(CASE {src} {whens} END AS INTEGER)"


def sql_int(field: str, src: str | None = None) -> str:
    src = src or q(field)
    return f"CASE WHEN regexp_full_match({src}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({src} AS INTEGER) END"


def sql_typed(field: str, src: str | None = None) -> str:
    return sql_encode(field, src) if field in S.CODEBOOK else sql_int(field, src)


def sql_label(expr: str) -> str:
    return f"CAST(({expr}) >= {S.PASS_MARK} AS INTEGER)"


def typed_fields(labels: bool = False) -> str:
    parts = []
    for f in S.RECORD_FIELDS:
        e = sql_typed(f)
        if labels and f in S.MARK_FIELDS:
            e = sql_label(e)
        parts.append(f"{e} AS {q(f)}")
    return ", ".join(parts)


def typed_cte(source: str = "student_records", labels: bool = False, name: str = "typed") -> str:
    return f"{name} AS (SELECT {ALL_META}, {typed_fields(labels)} FROM {source})"


KEEP_SQL = " AND ".join(f"{q(f)} {op} {v}" for f, op, v in S.KEEP_RULES)
FIELD_LIST = ", ".join(q(f) for f in S.RECORD_FIELDS)

LATEST_CTE = (
    "latest AS (SELECT * FROM student_records QUALIFY row_number() OVER "
    "(PARTITION BY student_id, school_year ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1)"
)


def metrics_sql(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> str:
    n = f"({tp} + {fp} + {tn} + {fn})"

    def div(a: str, b: str) -> str:
        return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END"

    t0 = f"CASE WHEN ({tn} + {fp}) = 0 THEN 0 ELSE ({tn} + {fp}) * {div(f'2 * {tn}', f'2 * {tn} + {fp} + {fn}')} END"
    t1 = f"CASE WHEN ({tp} + {fn}) = 0 THEN 0 ELSE ({tp} + {fn}) * {div(f'2 * {tp}', f'2 * {tp} + {fp} + {fn}')} END"
    return ", ".join([
        f"{div(f'{tp} + {tn}', n)} AS accuracy",
        f"{div(tn, f'{tn} + {fn}')} AS precision_0",
        f"{div(tn, f'{tn} + {fp}')} AS recall_0",
        f"{div(f'({t0}) + ({t1})', n)} AS f1",
        f"({div(tp, f'{tp} + {fn}')} + {div(tn, f'{tn} + {fp}')}) / 2 AS auc_hard",
    ])


CONFUSION_SQL = (
    "CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp, "
    "CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp, "
    "CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn, "
    "CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn"
)


def keyed_uniform_sql(seed: int, *keys: str) -> str:
    parts = ", ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5(concat_ws(':', {parts})), 1, 8)) AS BIGINT) / 4294967296.0)"
