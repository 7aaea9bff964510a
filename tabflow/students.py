"""The student-record preset: field names, codebook, domains, rules and model settings.

Every operator in the library takes these as arguments; this module is only the
default configuration for the student tables (``student_records``, ``feed_files``,
``feed_lines``).
"""

from __future__ import annotations

# The 33 record fields, in file order.
RECORD_FIELDS = (
    "school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu",
    "Mjob", "Fjob", "reason", "guardian", "traveltime", "studytime", "failures",
    "schoolsup", "famsup", "paid", "activities", "nursery", "higher", "internet",
    "romantic", "famrel", "freetime", "goout", "Dalc", "Walc", "health",
    "absences", "G1", "G2", "G3",
)

# Columns of student_records that describe where a record came from.
RECORD_META = ("student_id", "school_year", "district", "source_file", "line_no", "received_at")

# Codebook: for each categorical field, its values in code order (code = position).
_JOBS = ("other", "at_home", "teacher", "services", "health")
_NO_YES = ("no", "yes")
CODEBOOK = {
    "school": ("GP", "MS"),
    "sex": ("F", "M"),
    "address": ("R", "U"),
    "famsize": ("LE3", "GT3"),
    "Pstatus": ("A", "T"),
    "Mjob": _JOBS,
    "Fjob": _JOBS,
    "reason": ("other", "home", "reputation", "course"),
    "guardian": ("other", "father", "mother"),
    "schoolsup": _NO_YES,
    "famsup": _NO_YES,
    "paid": _NO_YES,
    "activities": _NO_YES,
    "nursery": _NO_YES,
    "higher": _NO_YES,
    "internet": _NO_YES,
    "romantic": _NO_YES,
}

CATEGORICAL_FIELDS = tuple(f for f in RECORD_FIELDS if f in CODEBOOK)
NUMERIC_FIELDS = tuple(f for f in RECORD_FIELDS if f not in CODEBOOK)
MARK_FIELDS = ("G1", "G2", "G3")

# Ordered substring replacements of the original codebook: (word, code) applied in
# this order, each rule seeing the previous rule's output. Only guardian differs
# from code order, so that "mother" is replaced before "other".
REPLACEMENT_RULES = {
    field: tuple((word, str(code)) for code, word in enumerate(words))
    for field, words in CODEBOOK.items()
}
REPLACEMENT_RULES["guardian"] = (("father", "1"), ("mother", "2"), ("other", "0"))

# Pass mark: 60% of the top mark of 20.
PASS_MARK = 12

# Valid ranges of the numeric fields (inclusive; None means unbounded).
DOMAINS = {
    "age": (15, 22),
    "Medu": (0, 4),
    "Fedu": (0, 4),
    "traveltime": (1, 4),
    "studytime": (1, 4),
    "failures": (0, 3),
    "famrel": (1, 5),
    "freetime": (1, 5),
    "goout": (1, 5),
    "Dalc": (1, 5),
    "Walc": (1, 5),
    "health": (1, 5),
    "absences": (0, None),
    "G1": (0, 20),
    "G2": (0, 20),
    "G3": (0, 20),
}

# Keep-rules of outlier removal: a row is kept when every rule holds.
KEEP_RULES = (
    ("age", "<>", 22),
    ("traveltime", "<>", 4),
    ("absences", "<", 17),
    ("Dalc", "<>", 5),
)

# The eighteen named outlier rules, counted independently (they overlap).
OUTLIER_RULES = (
    ("age", "=", 22),
    ("Pstatus", "=", 0),
    ("traveltime", "=", 4),
    ("studytime", "=", 4),
    ("failures", "=", 1),
    ("failures", "=", 2),
    ("failures", "=", 3),
    ("schoolsup", "=", 1),
    ("paid", "=", 1),
    ("nursery", "=", 0),
    ("higher", "=", 0),
    ("internet", "=", 0),
    ("famrel", "=", 1),
    ("famrel", "=", 2),
    ("freetime", "=", 1),
    ("Dalc", "=", 4),
    ("Dalc", "=", 5),
    ("absences", ">", 16),
)

# Feature sets of the learned jobs; the label is always G3.
BASE_FEATURES = RECORD_FIELDS[:30]
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "g1": BASE_FEATURES + ("G1",),
    "g1g2": BASE_FEATURES + ("G1", "G2"),
}
LABEL = "G3"

# Seeds of the repeatable random steps.
SPLIT_SEEDS = {"base": 2102020, "g1": 3102020, "g1g2": 4102020}
SPLIT_WEIGHTS = (0.7, 0.3)
SAMPLE_FRACTION = 0.809
SAMPLE_SEED = 9403040
BALANCE_SEED = 1402020
SOCIAL_SEED = 5102020
FOREST_SEED = 6102020

# Hand-tried model candidates, as parameter dicts per model family.
LOGISTIC_CANDIDATES = (
    {"maxIter": 50, "threshold": 0.4},
    {"maxIter": 50, "threshold": 0.5},
    {"maxIter": 50, "threshold": 0.55},
    {"maxIter": 100, "threshold": 0.5},
    {"maxIter": 100, "threshold": 0.55},
    {"maxIter": 150, "threshold": 0.55},
)
FOREST_CANDIDATES = (
    {"numTrees": 10, "maxDepth": 5, "subset": "onethird"},
    {"numTrees": 10, "maxDepth": 5, "subset": "sqrt"},
    {"numTrees": 10, "maxDepth": 5, "subset": "log2"},
    {"numTrees": 10, "maxDepth": 3, "subset": "sqrt"},
    {"numTrees": 10, "maxDepth": 8, "subset": "sqrt"},
)
SVM_CANDIDATES = (
    {"maxIter": 10, "regParam": 0, "depth": 2, "threshold": 0.5},
    {"maxIter": 100, "regParam": 0, "depth": 2, "threshold": 0},
    {"maxIter": 10, "regParam": 0, "depth": 2, "threshold": 0},
    {"maxIter": 100, "regParam": 0.1, "depth": 2, "threshold": 0},
    {"maxIter": 10, "regParam": 0.1, "depth": 2, "threshold": 0},
    {"maxIter": 150, "regParam": 0, "depth": 2, "threshold": 0},
    {"maxIter": 100, "regParam": 0, "depth": 2, "threshold": 0.5},
    {"maxIter": 100, "regParam": 0, "depth": 3, "threshold": 0},
)

# The settled choice per feature set, as used by the batch study.
STUDY_CHOICES = {
    "base": {
        "logistic": {"maxIter": 50, "threshold": 0.55},
        "forest": {"numTrees": 10, "maxDepth": 5, "subset": "onethird"},
        "svm": {"maxIter": 10, "regParam": 0, "depth": 2, "threshold": 0.5},
    },
    "g1": {
        "logistic": {"maxIter": 100, "threshold": 0.55},
        "forest": {"numTrees": 10, "maxDepth": 5, "subset": "onethird"},
        "svm": {"maxIter": 100, "regParam": 0, "depth": 2, "threshold": 0},
    },
}

# The classifier that scores the feed.
SCORING_SVM = {"maxIter": 10, "regParam": 0, "depth": 2, "threshold": 0.5}
SCORING_FEATURES = FEATURE_SETS["g1g2"]

# The forest that warns of failing next year.
WARNING_FOREST = {"numTrees": 40, "maxDepth": 7, "subset": "onethird"}

# The vertex table's attributes, in order.
VERTEX_ATTRIBUTES = (
    "age", "traveltime", "studytime", "failures", "famrel", "freetime", "goout",
    "Dalc", "Walc", "health", "absences", "G1",
)
