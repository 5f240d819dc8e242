"""Saved models: one ``PipelineModel`` of encoder stages and the classifier.

Stages, in order:

1. ``RequestAttributes`` - a request's genre list packed as genre bits;
   training rows already carry them;
2. ``AttributeEncoder`` - the movie vector (standardized year, then the 19
   genre indicators) and the index of each category value in its fitted
   vocabulary (unseen values get the extra index);
3. ``VectorSizeHint`` - the movie vector's fixed length, so the plan also
   works on streams;
4. ``OneHotEncoderModel`` - sparse indicator blocks; ``dropLast`` removes the
   extra index, so unseen values encode as all zeros;
5. ``VectorAssembler`` - one sparse feature vector in training order;
6. the classifier.

The encoder stage carries the fitted feature state (vocabularies, year mean
and scale) as a JSON parameter, so the classifier and its encoders are saved,
loaded and swapped together. Models are written with Spark ML's own writers
to any Hadoop-compatible URI, one new folder per run:
``<store>/<model type in lower case>/<YYYYMMDD>/<run id>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.config import CATEGORY_COLUMNS, GENRE_VOCABULARY
from reelspark.functions.genres import genre_bits_from_tags, genre_bits_to_indicators
from reelspark.operators.features import FeatureState, category_position

MODEL_FEATURES = "model_features"

# The request columns a saved model scores (its input signature).
REQUEST_SIGNATURE = (
    "user_id BIGINT, movie_id BIGINT, age BIGINT, gender STRING, occupation STRING, "
    "genres ARRAY<STRING>, release_year BIGINT"
)
GENRE_BITS = "genre_bits"


class RequestAttributes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``genre_bits`` (the request's vocabulary genres, packed) to requests."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(GENRE_BITS, genre_bits_from_tags(F.col("genres")))


class AttributeEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Standardize the movie vector's year and index the category values."""

    state = Param(Params._dummy(), "state", "fitted feature state as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state: str | None = None):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def feature_state(self) -> FeatureState:
        return FeatureState.from_json(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.feature_state()
        year = (F.col("release_year").cast("double") - F.lit(st.mean)) / F.lit(st.scale)
        movie = F.concat(F.array(year), genre_bits_to_indicators(F.col(GENRE_BITS)))
        out = dataset.withColumn("_movie_vec", array_to_vector(movie))
        for column, _ in CATEGORY_COLUMNS:
            out = out.withColumn(f"_{column}_idx", category_position(F.col(column), st.vocabulary(column)).cast("double"))
        return out


def feature_stages(spark: SparkSession, state: FeatureState) -> list:
    """Encoder, one-hot and assembler stages for ``state``. The one-hot stage
    is fitted on a tiny generated frame holding every index 0..k per column,
    so its sizes come from the vocabularies, not from the data."""
    sizes = [len(state.vocabulary(c)) for c, _ in CATEGORY_COLUMNS]
    top = max(sizes)
    indices = spark.range(top + 1).select(
        *[F.least(F.col("id"), F.lit(k)).cast("double").alias(f"_{c}_idx")
          for (c, _), k in zip(CATEGORY_COLUMNS, sizes)]
    )
    one_hot = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c, _ in CATEGORY_COLUMNS],
        outputCols=[f"_{c}_vec" for c, _ in CATEGORY_COLUMNS],
        dropLast=True, handleInvalid="error",
    ).fit(indices)
    assembler = VectorAssembler(
        inputCols=["_movie_vec"] + [f"_{c}_vec" for c, _ in CATEGORY_COLUMNS], outputCol=MODEL_FEATURES
    )
    # The assembler must know the movie vector's length up front: on a stream
    # it cannot look at a first row to find out.
    size_hint = VectorSizeHint(inputCol="_movie_vec", size=1 + len(GENRE_VOCABULARY), handleInvalid="error")
    return [AttributeEncoder(state=state.to_json()), size_hint, one_hot, assembler]


def model_folder(store: str, model_type: str, run_id: str, day: dt.date | None = None) -> str:
    """``<store>/<model type>/<YYYYMMDD>/<run id>``: a new folder per run."""
    day = day or dt.datetime.now(dt.timezone.utc).date()
    return f"{store.rstrip('/')}/{model_type.lower()}/{day.strftime('%Y%m%d')}/{run_id}"


def bundle(encoders: list, classifier) -> PipelineModel:
    """The servable model: request attributes, encoders, then classifier."""
    return PipelineModel(stages=[RequestAttributes()] + list(encoders) + [classifier])


def save_model(model: PipelineModel, path: str) -> str:
    """Write the model under ``path`` (which must be new) and return the URI.

    Registration happens only after this returns, by appending the run record,
    so a save that fails half-way is never served.
    """
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def encoder_state(model: PipelineModel) -> FeatureState:
    return next(s for s in model.stages if isinstance(s, AttributeEncoder)).feature_state()
