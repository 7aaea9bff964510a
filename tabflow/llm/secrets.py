"""Secrets left in texts, told from look-alikes by a random forest; Spark SQL and MLlib only.

Every long run of key characters in a word with a digit or an inner capital is a candidate, so
that links, markup and minified code give up each of theirs; so is a shorter run given to a
telling name, as in ``password=``. The forest judges it by its length, how often its characters
change class, how much of it the corpus's own vocabulary covers, the path it was found under and
the words before it. It learns from labelled findings, so what counts as a false positive is for
the user's reviewers to say.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored

#: The shortest value under any name, and the shortest one given to a telling name.
SHORTEST, SHORTEST_NAMED = 12, 6
KEY = r"[A-Za-z0-9+/_\-]"
NAMED = r"(?i:key|token|secret|passw[a-z]{0,4}|pwd|auth|credentials?|bearer)[\"']?[:=][\"']?"
NAMED_VALUE = rf"{NAMED}{KEY}{{{SHORTEST_NAMED},}}"
#: A run of key characters.
CANDIDATE = rf"(?:{KEY}{{{SHORTEST},}}|(?<={NAMED}){KEY}{{{SHORTEST_NAMED},}})"
#: Columns onto which the words around a value are hashed.
HASHED = 32
#: What stands between two candidates of a word, and the later one; an equals sign before more key characters is no padding.
NEXT = rf"(?s)\G(.*?)({CANDIDATE}(?:={{1,2}}+(?![A-Za-z0-9+/_\-]))?)"
NAMES = r"(?i)(key|token|secret|passw|pwd|auth|credential|bearer)"
HARMLESS = r"(?i)(commit|sha|checksum|hash|digest|uuid|md5|id|invoice|order|version|card|file)"
SAMPLE_PATH = r"(?i)(test|example|sample|mock|fixture|doc)"
FEATURES = [
    "length", "digit_share", "upper_share", "class_changes", "case_changes", "known_share",
    "sample_path", "path_depth", "assigned", "named_secret", "named_harmless",
]


def candidates(documents: DataFrame, key: str = "doc_id", path: str = "source", text: str = "text") -> DataFrame:
    """``key``, path, position (of the word, from 0), value and context of every candidate.

    Null and empty texts have none. Words are parted by white space and may hold several
    candidates. Context is what stands before the value: its own prefix, as in ``password=``,
    and the two words before it, or the candidate before it in the same word.
    """
    words = F.split(F.col(text), r"\s+")
    likely = F.col(text).rlike(rf"{KEY}{{{SHORTEST},}}|{NAMED_VALUE}")
    found = documents.where(likely).select(F.col(key), F.col(path).cast("string").alias("path"), words.alias("words")).select(
        key, "path", F.explode(F.filter(
            F.transform("words", lambda w, i: F.struct(
                i.alias("position"), w.alias("word"),
                F.concat_ws(" ", F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)))).alias("before"),
            )),
            lambda c: (c["word"].rlike(r"[0-9]|[a-z][A-Z]") & c["word"].rlike(rf"{KEY}{{{SHORTEST},}}")) | c["word"].rlike(NAMED_VALUE),
        )).alias("c")
    )
    parts = found.select(
        key, "path", F.col("c.position").alias("position"), F.col("c.before").alias("before"),
        F.regexp_extract_all("c.word", F.lit(NEXT), 1).alias("gaps"), F.regexp_extract_all("c.word", F.lit(NEXT), 2).alias("values"),
    )
    # Only the nearest candidate counts as context: whole prefixes would grow with the square of a word's length.
    each = F.transform("values", lambda v, i: F.struct(v.alias("value"), F.when(
        i == 0, F.concat_ws(" ", "before", F.get("gaps", i))).otherwise(F.concat(F.get("values", i - 1), F.get("gaps", i))).alias("context")))
    return parts.select(key, "path", "position", F.inline(each))


def vocabulary(documents: DataFrame, text: str = "text", size: int = 20_000) -> DataFrame:
    """word: the ``size`` most frequent words of three letters or more, counted over all texts."""
    words = documents.select(F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("word")).where("length(word) >= 3")
    return words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).select("word")


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates; ``words`` is a bounded vocabulary."""
    # Labelled findings may be empty.
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    parts = F.regexp_extract_all("value", F.lit(r"([A-Z]?[a-z]{2,}|[A-Z]{3,})"), 1)
    pieces = found.select("value").distinct().select("value", F.explode(parts).alias("part"))
    known = pieces.join(F.broadcast(words), F.lower("part") == F.col("word")).groupBy(F.col("value").alias("_value")).agg(F.sum(F.length("part")).alias("known"))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")
    changes = lambda masked: F.length(F.regexp_replace(masked, r"(.)\1+", "$1")) - 1
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    path = F.coalesce("path", F.lit(""))
    flag = lambda c: c.cast("double")
    words_before = F.regexp_extract_all(F.lower("context"), F.lit(r"(\p{L}+)"), 1)
    folders = F.transform(F.split(F.lower(path), "/"), lambda folder: F.concat(F.lit("/"), folder))
    return found.join(known, value == F.col("_value"), "left").withColumns({
        "length": length.cast("double"), "digit_share": count("[0-9]") / length, "upper_share": count("[A-Z]") / length,
        "class_changes": changes(F.lower(classes)) / length, "case_changes": changes(F.regexp_replace(classes, "0", "")) / length,
        "known_share": F.coalesce("known", F.lit(0)) / length,
        "sample_path": flag(path.rlike(SAMPLE_PATH)), "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
        "assigned": flag(F.col("context").rlike(r"[=:]\s*[\"']?$")), "named_secret": flag(F.col("context").rlike(NAMES)), "named_harmless": flag(F.col("context").rlike(HARMLESS)),
        "around": F.coalesce(F.concat(words_before, folders), folders),
    }).drop("_value", "known")


def fit(findings: DataFrame, words: DataFrame, trees: int = 40, depth: int = 8, seed: int = 17) -> PipelineModel | None:
    """A forest from labelled findings: path, value, context and a 0/1 label (1: a secret); None if there are none.

    Findings without a value or a label are left out.
    """
    known = stored(findings.where("label is not null and value is not null").select("path", "value", F.coalesce("context", F.lit("")).alias("context"), F.col("label").cast("double").alias("label")), "findings")
    if known.isEmpty():
        return None
    rows = stored(with_features(known, words), "examples")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
    hashed = HashingTF(numFeatures=HASHED, binary=True, inputCol="around", outputCol="hashed")
    return Pipeline(stages=[hashed, VectorAssembler(inputCols=[*FEATURES, "hashed"], outputCol="features"), forest]).fit(rows)


def scan(documents: DataFrame, forest: PipelineModel | None, words: DataFrame, key: str = "doc_id", path: str = "source", text: str = "text") -> DataFrame:
    """Every candidate of every whole text, with its probability and whether it is taken for a secret (0.5 or more).

    Without a forest, both are null.
    """
    found = candidates(documents, key, path, text)
    if forest is None:
        judged, probability = found, F.lit(None).cast("double")
    else:
        judged = forest.transform(with_features(stored(found, "secret_candidates"), words))
        # Where all findings had one label, the forest knows of no other.
        probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return judged.select(key, "path", "position", "value", "context", probability.alias("probability")).withColumn("is_secret", F.col("probability") >= 0.5)
