"""Fixed vocabularies, defaults and session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Genre flag columns of the movie catalogue, in file order.
GENRE_FLAG_COLUMNS = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "war", "western",
]

# Display name of each genre flag column (same order as GENRE_FLAG_COLUMNS).
GENRE_DISPLAY_NAMES = {
    "unknown": "unknown", "action": "Action", "adventure": "Adventure",
    "animation": "Animation", "childrens": "Children's", "comedy": "Comedy",
    "crime": "Crime", "documentary": "Documentary", "drama": "Drama",
    "fantasy": "Fantasy", "film_noir": "Film-Noir", "horror": "Horror",
    "musical": "Musical", "mystery": "Mystery", "romance": "Romance",
    "sci_fi": "Sci-Fi", "thriller": "Thriller", "war": "War", "western": "Western",
}

# Configured order of genre names in tag strings: the flags in file order with
# "unknown" moved to the end.
GENRE_TAG_ORDER = [GENRE_DISPLAY_NAMES[c] for c in GENRE_FLAG_COLUMNS[1:]] + ["unknown"]

# Genre vocabulary of the multi-hot features: Unicode code-point order.
GENRE_VOCABULARY = sorted(GENRE_TAG_ORDER)

# Flag column behind each genre display name.
GENRE_COLUMN_OF = {name: col for col, name in GENRE_DISPLAY_NAMES.items()}

ENGAGEMENT_THRESHOLD = 4
TEST_SHARE = 0.2
SEED = 42
MODEL_NAME = "engagement_classifier"
LOGISTIC_REGRESSION = "LogisticRegression"
RANDOM_FOREST = "RandomForestClassifier"
MODEL_TYPES = (LOGISTIC_REGRESSION, RANDOM_FOREST)

# Default hyper-parameters per model type.
DEFAULT_PARAMS = {
    LOGISTIC_REGRESSION: {"C": 1.0, "max_iter": 1000, "random_state": SEED},
    RANDOM_FOREST: {
        "n_estimators": 200, "max_depth": 15, "min_samples_leaf": 5,
        "random_state": SEED,
    },
}

# The demographic columns one-hot encoded, in feature order, with the prefix
# of their feature names.
CATEGORY_COLUMNS = [("gender", "Gender"), ("age", "Age"), ("occupation", "Occupation")]


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, model stores and stream checkpoints live here, so they
    survive the loss of an executor. The setting is read from the session and
    never invented: a job that needs it fails when it is unset.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/reelspark/{name}-{uuid.uuid4().hex[:12]}"
