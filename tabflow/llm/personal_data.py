"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Well-formed cases follow from patterns and checks. The rest (a phone number without its
country code, a card in odd groups) is found by a semi-Markov conditional random field: it
scores whole spans, by what only a whole span shows (its digits, its grouping, whether its
check digit fits, the word before it), and a dynamic program over spans of bounded length
chooses boundaries and kinds together. Spans found by pattern are fixed points of it.

The field looks at runs of words that hold a digit or an at sign; nothing else can start a
span, so texts without any cost one search.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import bounded_sample, stored

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

WORD = re.compile(r"\S+")
TRIGGER = re.compile(r"[0-9@]")
#: Words a span may cover, and words of a run that an example to learn from has at most.
LONGEST, RUN = 5, 64
#: Longer words are never spans that the field adds.
WIDEST = 80
LEAD, TRAIL = "\"'<[{,;:!?.", "\"'>]},;:!?.)"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and not overlapping within a kind; code points, end exclusive."""
    spans: list[Span] = []
    done = after_at = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        before = text[max(done, after_at) : m.start()]
        start = m.start() - (len(before) - len(before.rstrip(LOCAL)))
        after_at = m.start() + 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            done = m.end()
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15] if "+" in text else []
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def runs(text: str, most: float = float("inf")) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of neighbouring words with a digit or at sign: the word before, and each word's trimmed place.

    Runs are whole unless ``most`` is given, which parts them after so many words.
    """
    before, run, end = "", [], -2
    at = 0
    while (hit := TRIGGER.search(text, at)) is not None:
        start = hit.start()
        while start > end and start > 0 and not text[start - 1].isspace():
            start -= 1
        word = WORD.match(text, start)
        if run and (start != end + 1 or text[end] == "\n" or len(run) >= most):
            yield before, run
            run = []
        if not run:
            before = (text[max(0, start - 24) : start].split() or [""])[-1].strip(LEAD + TRAIL + "=(").lower()
        body = word[0]
        left = len(body) - len(body.lstrip(LEAD))
        right = len(body.rstrip(TRAIL))
        run.append((start + left, start + max(left, right)))
        end = at = word.end()
    if run:
        yield before, run


def features(span: str, before: str) -> np.ndarray:
    """What a whole span shows: digits, groups, marks, check digit, and the word before."""
    digits = NOT_DIGIT.sub("", span)
    groups = [g for g in NOT_DIGIT.split(span) if g]
    n, letters = len(digits), any(c.isalpha() for c in span)
    at = span.count("@") == 1 and not span.startswith("@")
    return np.array([
        1.0, at, at and "." in span.rpartition("@")[2].strip("."), letters, n == 0, n < 7, 9 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19,
        12 <= n <= 19 and luhn(digits), span.startswith("+"), "(" in span and ")" in span, " " in span, "." in span, "-" in span,
        len(groups) == 1, len(groups) == 4 and all(len(g) <= 3 for g in groups), len(groups) in (3, 4) and len(groups[-1]) == 4 and len(groups[-2]) == 3 and not letters,
        len(groups) == 4 and all(len(g) == 4 for g in groups), before in ("phone", "tel", "call", "mobile", "fax"), before in ("card", "visa", "mastercard", "payment"),
        before in ("mail", "email", "e-mail", "contact"), before in ("ip", "host", "server", "address"),
    ], float)


def candidates(text: str, before: str, run: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    """First word, word after the last, and features of every span of bounded length, by first word."""
    return (
        (i, j, features(text[run[i][0] : run[j - 1][1]], before if i == 0 else ""))
        for i in range(len(run)) for j in range(i + 1, min(len(run), i + LONGEST) + 1)
        if run[j - 1][1] - run[i][0] <= WIDEST
    )


def forward(n: int, scored: Iterable[tuple[int, int, np.ndarray]], best: bool) -> tuple[np.ndarray, list]:
    """Log weight (or greatest weight, with its choices) of all ways to part the first k words into spans.

    ``scored`` ascends by first word or by last word; few of its spans are held at a time.
    """
    total, choice = np.full(n + 1, -np.inf), [None] * (n + 1)
    total[0] = 0
    ending: dict[int, list] = {}
    spans = iter(scored)
    span = next(spans, None)
    for j in range(1, n + 1):
        while span is not None and span[0] < j:
            ending.setdefault(span[1], []).append((span[0], span[2]))
            span = next(spans, None)
        ways = [(total[j - 1], j - 1, None)] + [(total[i] + w, i, k) for i, s in ending.pop(j, ()) for k, w in enumerate(s)]
        if best:
            total[j], *choice[j] = max(ways, key=lambda w: w[0])
        else:
            total[j] = np.logaddexp.reduce([w[0] for w in ways])
    return total, choice


def fit_field(examples: list[str], epochs: int = 12) -> np.ndarray:
    """Weights (kinds x features) that make the marked spans of the examples likely.

    An example is a short text; its spans are those that patterns find. Each is also shown
    in the forms that patterns miss: phones without country code, cards in groups of four.
    """
    rows = []
    for text in examples:
        found = pattern_spans(text)
        shown = [(text, found)]
        for kind, a, b in found[:1]:
            digits = NOT_DIGIT.sub("", text[a:b])
            if kind == "phone" and len(digits) >= 10:
                other = f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"
            elif kind == "card":
                other = ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
            else:
                continue
            shown.append((f"{text[:a]}{other}", [("phone" if kind == "phone" else "card", a, a + len(other))]))
        for t, spans in shown:
            for before, run in runs(t, RUN):
                marked = {(a, b): KINDS.index(k) for k, a, b in spans}
                options = list(candidates(t, before, run))
                if options:
                    gold = [(k, marked.get((run[i][0], run[j - 1][1]))) for k, (i, j, _) in enumerate(options)]
                    rows.append((len(run), options, np.array([o[2] for o in options]), [(k, kind) for k, kind in gold if kind is not None]))
    if not rows:
        return np.full((len(KINDS), len(features("", ""))), -10.0)
    weights = np.zeros((len(KINDS), rows[0][2].shape[1]))
    square = np.full_like(weights, 1e-6)
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for r in rng.permutation(len(rows)):
            n, options, x, gold = rows[r]
            s = x @ weights.T
            ahead, _ = forward(n, [(i, j, s[k]) for k, (i, j, _) in enumerate(options)], best=False)
            back, _ = forward(n, [(n - j, n - i, s[k]) for k, (i, j, _) in reversed(list(enumerate(options)))], best=False)
            outer = np.array([ahead[i] + back[n - j] for i, j, _ in options])
            expected = np.exp(outer[:, None] + s - ahead[n])
            for k, kind in gold:
                expected[k, kind] -= 1
            grad = expected.T @ x + 1e-4 * weights
            square += grad**2
            weights -= 0.3 * grad / np.sqrt(square)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans found by pattern, and those that the field adds outside them."""
    if not text or TRIGGER.search(text) is None:
        return [], []
    fixed, added = pattern_spans(text), []
    taken: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in fixed):
        if taken and a < taken[-1][1]:
            a, b = taken[-1][0], max(b, taken.pop()[1])
        taken.append((a, b))
    k = 0
    for before, run in runs(text):
        free = []
        for a, b in run:
            while k < len(taken) and taken[k][1] <= a:
                k += 1
            free.append(k == len(taken) or taken[k][0] >= b)
        if not any(free):
            continue
        _, choice = forward(len(run), ((i, j, weights @ x) for i, j, x in candidates(text, before, run) if all(free[i:j])), best=True)
        j = len(run)
        while j:
            i, kind = choice[j]
            if kind is not None:
                added.append((KINDS[kind], run[i][0], run[j - 1][1]))
            j = i
    return fixed, in_order(added)


def fit(documents: DataFrame, text: str = "text", max_examples: int = 2_000) -> np.ndarray:
    """Fit the field on at most ``max_examples`` short passages around digits and at signs."""

    @F.pandas_udf("array<string>")
    def passages(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[max(0, run[0][0] - 24) : run[-1][1] + 1] for _, run in runs(t, RUN) if run[-1][1] - run[0][0] <= 200] for t in texts], dtype=object)

    found = documents.where(F.col(text).rlike("[0-9@]")).select(F.explode(passages(text)).alias("passage")).distinct()
    found = stored(found, "passages")
    return fit_field([r.passage for r in bounded_sample(found, max_examples, "passage", of=found.count()).collect()])


def find(text: Column, weights: np.ndarray) -> Column:
    """A struct of two arrays of (kind, start, end): ``fixed`` by pattern, ``added`` by the field."""
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"struct<fixed:{spans},added:{spans}>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda found: [dict(zip(("kind", "start", "end"), s)) for s in found]
        for texts in batches:
            yield pd.DataFrame([tuple(map(named, find_spans(t, weights))) for t in texts], columns=["fixed", "added"])

    return found(text)


def redact(text: Column, weights: np.ndarray) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                parts, at = [], 0
                for kind, a, b in in_order([s for found in find_spans(t, weights) for s in found]):
                    if a >= at:
                        parts += [t[at:a], f"<{kind}>"]
                    at = max(at, b)
                out.append("".join([*parts, t[at:]]) if parts else t)
            yield pd.Series(out, dtype=object)

    return redacted(text)
