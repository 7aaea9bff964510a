"""Language identification, words first.

A word met in training scores each language by its log frequency there. An unseen word
falls back to its longest character n-grams that any language knows, then to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
REMEMBERED = 300_000


@dataclass
class LanguageModel:
    """Log frequency of each known word and n-gram in each language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


class WordScores(dict):
    """Rows of a growing table of scores, by word."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> np.ndarray | float:
        if (known := self.model.words.get(word)) is not None:
            return known
        marked, grams = f" {word} ", self.model.grams
        for n in range(min(LONGEST, len(marked)), 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := grams.get(marked[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 2_000, max_words: int = 50_000) -> LanguageModel:
    """Learn from about ``max_documents`` documents of each language, chosen by a hash of the text.

    Rows with a null language or text are left out. The ``max_words`` words most frequent in their
    language are kept as words; all words count towards the n-grams.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = usable.groupBy("lang").count()
    share = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(F.broadcast(sizes), "lang").where(share * F.col("count") < max_documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for name, t in zip(batch["lang"], batch["text"]):
                found.setdefault(name, Counter()).update(LETTERS.findall(t.lower()))
            grams: dict[str, Counter] = {}
            for name, words in found.items():
                own = grams.setdefault(name, Counter())
                for word, n in words.items():
                    marked = f" {word} "
                    for size in range(1, LONGEST + 1):
                        for i in range(len(marked) - size + 1):
                            own[marked[i : i + size]] += n
            for kind, tables in (("word", found), ("gram", grams)):
                for name, table in tables.items():
                    yield pd.DataFrame({"kind": kind, "lang": name, "item": list(table), "n": list(table.values())})

    counts = sample.select("lang", "text").mapInPandas(count, "kind string, lang string, item string, n long").groupBy("kind", "item", "lang").agg(F.sum("n").alias("n"))
    # Items compete by their share within a language, so that rare languages keep theirs.
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("whole"))
    by_item = counts.join(totals, ["kind", "lang"]).groupBy("kind", "item").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"), F.sum("n").alias("all"), F.max(F.col("n") / F.col("whole")).alias("share"))
    words = by_item.where("kind = 'word' and all > 1").orderBy(F.desc("share"), "item").limit(max_words).collect()
    grams = by_item.where("kind = 'gram' and all > 1").orderBy(F.desc("share"), "item").limit(max_words).collect()
    languages = sorted({name for row in (*words, *grams) for name in row.n})

    def table(rows: list) -> dict[str, np.ndarray]:
        if not rows:
            return {}
        n = np.array([[row.n.get(name, 0) for name in languages] for row in rows], float)
        return dict(zip([row.item for row in rows], np.log((n + 0.1) / (n.sum(0) + 0.1 * len(rows))).astype(np.float32)))

    return LanguageModel(languages, table(words), table(grams))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of lang and score (0 to 1, the probability of that language).

    ``und`` with score 0 for texts without a letter, null texts, and where nothing was learned.
    """

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for texts in batches:
            out = []
            for t in texts:
                words = LETTERS.findall(t.lower()) if t else []
                # Number signs such as a half count as word characters, but are no letters.
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    out.append(("und", 0.0))
                    continue
                if len(scores) > REMEMBERED:
                    scores = WordScores(model)
                rows = np.fromiter(map(scores.__getitem__, words), np.int32, len(words))
                total = scores.table[rows].sum(0, dtype=float)
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return identified(text)
