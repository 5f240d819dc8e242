"""Fitted feature state and the labelled training table.

Fitting reads only what each statistic needs and brings only the fitted state
(a median, a mean and scale, the category vocabularies) to the driver:

* the median year is a *weighted* median over movies, each movie weighted by
  its number of joined rating rows, computed from two columns of the ratings
  (``user_id``, ``movie_id``) aggregated per movie before any wide join;
* the vocabularies are the distinct values of the users table, bounded by the
  number of categories, not by the data.

The joins carry only a few numbers for each movie and user: the year, the packed
genres and the positions of the user's categories. They become the feature array
after the joins, so shuffled ratings and hashed catalogues stay small.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.config import CATEGORY_COLUMNS, GENRE_VOCABULARY
from reelspark.functions.dates import release_year
from reelspark.functions.genres import genre_bits_from_flags, genre_bits_to_indicators, genre_indicators
from reelspark.operators.prepare import RATING_COLUMNS, catalogue, engagement, joined_rows, movie_years


@dataclass
class FeatureState:
    """Everything fitted before training that scoring must reuse."""

    genders: list = field(default_factory=list)
    ages: list = field(default_factory=list)
    occupations: list = field(default_factory=list)
    median_year: float | None = None
    mean: float = 0.0
    scale: float = 1.0

    def vocabulary(self, column: str) -> list:
        return {"gender": self.genders, "age": self.ages, "occupation": self.occupations}[column]

    def feature_names(self) -> list[str]:
        names = ["ReleaseYear"] + list(GENRE_VOCABULARY)
        for column, prefix in CATEGORY_COLUMNS:
            names += [f"{prefix}_{_text(v)}" for v in self.vocabulary(column)]
        return names

    def feature_count(self) -> int:
        return 1 + len(GENRE_VOCABULARY) + len(self.genders) + len(self.ages) + len(self.occupations)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))


def _text(value) -> str:
    return "None" if value is None else str(value)


# ---------------------------------------------------------------- median year

def movie_join_weights(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``(movie_id, w)``: how many joined rows each movie's ratings produce per
    movies row, counting repeated user rows. Users are joined as they are, so a
    heavy rater can be split, and partial aggregation keeps the hot movie from
    reaching one task with all its rows."""
    return (
        ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id")
        .join(catalogue(users.select("user_id")), "user_id", "inner")
        .groupBy("movie_id").agg(F.count("*").alias("w"))
    )


def weighted_years(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """``(movie_id, release_year, w)`` per movies row that has joined ratings."""
    return catalogue(movie_years(movies)).join(movie_join_weights(ratings, users), "movie_id", "inner")


def impute_median(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Exact median year over joined rows, the rows it fills, and all joined rows."""
    wy = weighted_years(ratings, movies, users)
    has_year = F.col("release_year").isNotNull()
    return wy.agg(
        F.percentile(F.when(has_year, F.col("release_year")), F.lit(0.5), F.col("w")).alias("median_year"),
        F.coalesce(F.sum(F.when(~has_year, F.col("w"))), F.lit(0)).cast("bigint").alias("filled_rows"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows"),
    )


def approx_median_year(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median year over the joined rows with rank error at most
    ``1/accuracy`` of the non-null count, for year-like columns too wide for an
    exact median; one sketch per task, merged once."""
    joined = joined_rows(ratings, movies, users)
    return joined.agg(
        F.percentile_approx("release_year", 0.5, accuracy).cast("double").alias("approx_median_year"),
        F.count("release_year").cast("bigint").alias("non_null_rows"),
    )


# ---------------------------------------------------------------- vocabularies

def fit_vocabulary(users: DataFrame) -> DataFrame:
    """``(feature, position, value)`` for gender, age and occupation.

    Age orders by number, text by code point (binary string order), and a null
    category comes last. The ranking window runs over distinct values only.
    """
    parts = []
    for column, _ in CATEGORY_COLUMNS:
        c = F.col(column)
        parts.append(users.select(
            F.lit(column).alias("feature"),
            c.cast("string").alias("value"),
            (c.cast("bigint") if column == "age" else F.lit(None).cast("bigint")).alias("_num"),
        ).distinct())
    values = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = Window.partitionBy("feature").orderBy(
        F.col("value").isNull().asc(), F.col("_num").asc(), F.col("value").asc()
    )
    return values.select(
        "feature", (F.row_number().over(order) - 1).cast("bigint").alias("position"), "value"
    )


def collect_vocabularies(users: DataFrame) -> dict[str, list]:
    """The fitted vocabularies as Python lists, ages as integers: part of the
    fitted state, which is saved with every model."""
    rows = fit_vocabulary(users).collect()
    out: dict[str, list] = {column: [] for column, _ in CATEGORY_COLUMNS}
    for r in sorted(rows, key=lambda r: (r.feature, r.position)):
        value = r.value
        if r.feature == "age" and value is not None:
            value = int(value)
        out[r.feature].append(value)
    return out


def category_position(value: Column, vocabulary: list) -> Column:
    """Position of ``value`` in ``vocabulary`` (null matches a null entry); any
    other value gets ``len(vocabulary)``.

    The vocabulary is a single map constant, so plans don't grow with it.
    """
    k = len(vocabulary)
    known = json.dumps({str(v): i for i, v in enumerate(vocabulary) if v is not None})
    null_position = vocabulary.index(None) if None in vocabulary else k
    found = F.try_element_at(F.from_json(F.lit(known), "map<string,int>"), value.cast("string"))
    return F.when(value.isNull(), F.lit(null_position)).otherwise(F.coalesce(found, F.lit(k)))


def category_block(value: Column, vocabulary: list) -> Column:
    """One 0.0/1.0 entry per vocabulary value, 1.0 where ``value`` equals it
    (null equals the null category); an unseen value gives all zeros."""
    return position_block(category_position(value, vocabulary), len(vocabulary))


def position_block(position: Column, k: int) -> Column:
    """``k`` entries 0.0, but 1.0 at ``position``, from 0; none at position ``k``."""
    zeros = F.array_repeat(F.lit(0.0), k)
    # A window of k entries over zeros with a single one in the middle.
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), F.lit(k + 1) - position, F.lit(k))


def user_vector(state: FeatureState) -> Column:
    """Gender, age and occupation blocks over the fitted vocabularies."""
    return F.concat(*[category_block(F.col(column), state.vocabulary(column)) for column, _ in CATEGORY_COLUMNS])


def one_hot(users: DataFrame, state: FeatureState) -> DataFrame:
    return users.select("user_id", user_vector(state).alias("user_vector"))


def assemble_features(users: DataFrame) -> DataFrame:
    """``(position, name, block)`` of every feature, computed from the users
    table: year, the 19 genres, then one indicator per vocabulary value."""
    vocab = fit_vocabulary(users)
    block_order = F.when(F.col("feature") == "gender", 0).when(F.col("feature") == "age", 1).otherwise(2)
    sizes = vocab.groupBy("feature").agg(F.count("*").alias("_size")).withColumn("_block", block_order)
    running = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("feature", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    prefix = (F.when(F.col("feature") == "gender", "Gender_")
              .when(F.col("feature") == "age", "Age_").otherwise("Occupation_"))
    categories = vocab.join(offsets, "feature").select(
        (F.lit(1 + len(GENRE_VOCABULARY)) + F.col("_offset") + F.col("position")).cast("bigint").alias("position"),
        F.concat(prefix, F.coalesce(F.col("value"), F.lit("None"))).alias("name"),
        F.col("feature").alias("block"),
    )
    spark = users.sparkSession
    fixed = spark.createDataFrame(
        [(0, "ReleaseYear", "year")] + [(i + 1, g, "genre") for i, g in enumerate(GENRE_VOCABULARY)],
        "position bigint, name string, block string",
    )
    return fixed.unionByName(categories)


# ---------------------------------------------------------------- training table

def fit_median(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> FeatureState:
    """State with the median year alone, for steps that encode no category."""
    return FeatureState(median_year=impute_median(ratings, movies, users).first()["median_year"])


def fit_state(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> FeatureState:
    """Fit the median year and the vocabularies (small jobs, small results)."""
    median = impute_median(ratings, movies, users).first()["median_year"]
    vocab = collect_vocabularies(users)
    return FeatureState(
        genders=vocab["gender"], ages=vocab["age"], occupations=vocab["occupation"],
        median_year=median,
    )


def save_state(spark, state: FeatureState, path: str) -> None:
    """Write the fitted state to the new folder ``path`` as one line of JSON."""
    spark.createDataFrame([(state.to_json(),)], "value string").coalesce(1).write.text(path)


def load_state(spark, path: str) -> FeatureState:
    return FeatureState.from_json(spark.read.text(path).first()["value"])


def movie_table(movies: DataFrame, state: FeatureState) -> DataFrame:
    """``(movie_id, release_year, genre_bits)`` per movies row: the
    median-filled year and the packed genre indicators; rows whose year stays
    null drop."""
    years = movies.select(
        "movie_id",
        F.coalesce(release_year(F.col("release_date")).cast("double"),
                   F.lit(state.median_year).cast("double")).alias("release_year"),
        genre_bits_from_flags().alias("genre_bits"),
    )
    return years.where(F.col("release_year").isNotNull())


def training_rows(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                  state: FeatureState) -> DataFrame:
    """The compact form of the training table: the rating, its label, the
    movie's filled year and packed genres, and the rater's raw gender, age
    and occupation. Encoding is left to the model's encoder stages, so rows
    stay a few dozen bytes on disk and in memory."""
    uv = users.select("user_id", "gender", "age", "occupation")
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .select(*RATING_COLUMNS)
        .join(catalogue(movie_table(movies, state)), "movie_id", "inner")
        .join(catalogue(uv), "user_id", "inner")
        .select(*RATING_COLUMNS, engagement().alias("engagement"), "release_year", "genre_bits",
                "gender", "age", "occupation")
    )


def build_training_table(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                         state: FeatureState | None = None) -> tuple[DataFrame, FeatureState]:
    """The labelled feature table and the fitted state it was encoded with.

    One row per (rating, movies row, users row) match; ``features`` is year
    (median-filled, unscaled), 19 genre indicators and the one-hot blocks.
    """
    state = state or fit_state(ratings, movies, users)
    places = {column: f"_{column}" for column, _ in CATEGORY_COLUMNS}
    people = users.select("user_id", *[category_position(F.col(c), state.vocabulary(c)).alias(p) for c, p in places.items()])
    features = F.concat(F.array("release_year"), genre_bits_to_indicators(F.col("genre_bits")),
                        *[position_block(F.col(p), len(state.vocabulary(c))) for c, p in places.items()])
    table = (
        ratings.where(F.col("movie_id").isNotNull())
        .select(*RATING_COLUMNS)
        .join(catalogue(movie_table(movies, state)), "movie_id", "inner")
        .join(catalogue(people), "user_id", "inner")
        .select(*RATING_COLUMNS, features.alias("features"), engagement().alias("engagement"))
    )
    return table, state


def drop_incomplete(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                    state: FeatureState | None = None) -> DataFrame:
    """Joined rows with the median-filled year, without rows lacking a year or label."""
    state = state or fit_median(ratings, movies, users)
    filled = joined_rows(ratings, movies, users).select(
        *RATING_COLUMNS,
        F.coalesce(F.col("release_year").cast("double"), F.lit(state.median_year).cast("double")).alias("release_year"),
        "engagement",
    )
    return filled.na.drop("any", subset=["release_year", "engagement"])


def check_training_table(table: DataFrame, feature_count: int, label: str = "engagement") -> DataFrame:
    """Row and class counts of a training table, failing on an empty table
    (lazily, inside the aggregate) or a non-integer label (at once)."""
    kind = table.schema[label].dataType.typeName()
    if kind not in ("long", "integer", "short", "byte"):
        raise TypeError(f"label column {label!r} must be an integer type, not {kind}")
    counts = table.agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, 1)), F.lit(0)).alias("positives"),
        F.coalesce(F.sum(F.when(F.col(label) == 0, 1)), F.lit(0)).alias("negatives"),
    )
    rows = F.when(F.col("rows") == 0, F.raise_error(F.lit("training table is empty")).cast("bigint")).otherwise(F.col("rows"))
    return counts.select(
        rows.cast("bigint").alias("rows"),
        F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
        F.lit(feature_count).cast("bigint").alias("features"),
    )


# ---------------------------------------------------------------- year scaler

def fit_scaler(ratings: DataFrame, movies: DataFrame, users: DataFrame,
               state: FeatureState | None = None) -> DataFrame:
    """Mean, population deviation and scale of the filled year over the
    training table, from per-movie join weights (no wide join needed)."""
    state = state or fit_median(ratings, movies, users)
    wy = weighted_years(ratings, movies, users).select(
        F.coalesce(F.col("release_year").cast("double"), F.lit(state.median_year).cast("double")).alias("y"),
        F.col("w").cast("double").alias("w"),
    ).where(F.col("y").isNotNull()).persist()  # one row per movie, read by two aggregates
    try:
        totals = wy.agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("s")).first()
        n = totals["n"] or 0.0
        mean = (totals["s"] / n) if n else None
        spread = wy.agg(F.sum(F.col("w") * (F.col("y") - F.lit(mean)) ** 2).alias("ss")).first()["ss"] if n else None
    finally:
        wy.unpersist()
    sd = (spread / n) ** 0.5 if n else None
    scale = sd if sd else 1.0
    spark = ratings.sparkSession
    return spark.createDataFrame(
        [(mean, sd, scale, int(n))], "mean double, sd double, scale double, rows bigint"
    )


def scaler_values(train: DataFrame, year: str = "release_year") -> tuple[float, float]:
    """(mean, scale) of the year column over the rows of ``train``; scale is
    the population deviation, or 1 when it is 0."""
    row = train.agg(F.avg(year).alias("mean"), F.stddev_pop(year).alias("sd")).first()
    mean = row["mean"] if row["mean"] is not None else 0.0
    scale = row["sd"] if row["sd"] else 1.0
    return float(mean), float(scale)


def standardize(movies: DataFrame, state: FeatureState) -> DataFrame:
    """Each movies row's filled year and its standardized value."""
    filled = F.coalesce(release_year(F.col("release_date")).cast("double"),
                        F.lit(state.median_year).cast("double"))
    return movies.select(
        "movie_id", filled.alias("release_year"),
        ((filled - F.lit(state.mean)) / F.lit(state.scale)).alias("scaled_year"),
    )


def input_example(table: DataFrame) -> DataFrame:
    """The first training row by ts, user, movie, rating (nulls first), then features.

    The first values of the four columns are looked up alone, so feature arrays are
    built only for the rows that have them.
    """
    keys = ["ts", "user_id", "movie_id", "rating"]
    first = table.select(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in keys]).first()
    tied = table.where(F.lit(False)) if first is None else table
    for c in keys if first else []:
        tied = tied.where(F.col(c).eqNullSafe(F.lit(first[c])))
    return tied.orderBy(F.col("features").asc_nulls_first()).limit(1).select(
        "user_id", "movie_id", "ts", "features", F.size("features").cast("bigint").alias("feature_count"))


def request_features(state: FeatureState, year: Column, genres: Column) -> Column:
    """The training feature array for request attributes: the scaled year, the
    genre indicators of ``genres`` and the one-hot blocks of the columns
    gender, age and occupation. Catalogue values are never looked up."""
    scaled = (year.cast("double") - F.lit(state.mean)) / F.lit(state.scale)
    return F.concat(F.array(scaled), genre_indicators(genres), user_vector(state))


_JOINED_SQL = """
WITH y AS (
  SELECT movie_id,
         CASE WHEN release_date IS NULL OR release_date = '' THEN NULL
              ELSE year(strptime(release_date, '%d-%b-%Y')) END AS release_year
  FROM movies),
j AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, y.release_year,
         CASE WHEN r.rating >= 4 THEN 1 ELSE 0 END AS engagement
  FROM ratings r JOIN y ON r.movie_id = y.movie_id JOIN users u ON r.user_id = u.user_id),
m AS (SELECT quantile_cont(release_year, 0.5) AS med FROM j),
t AS (SELECT j.*, CAST(coalesce(j.release_year, m.med) AS DOUBLE) AS filled FROM j, m
      WHERE coalesce(j.release_year, m.med) IS NOT NULL),
s AS (SELECT avg(filled) AS mean, stddev_pop(filled) AS sd,
             CASE WHEN stddev_pop(filled) IS NULL OR stddev_pop(filled) = 0 THEN 1.0 ELSE stddev_pop(filled) END AS scale,
             count(*) AS n FROM t)
"""

IMPUTE_MEDIAN_SQL = _JOINED_SQL + """
SELECT CAST(quantile_cont(release_year, 0.5) AS DOUBLE) AS median_year,
       CAST(count(*) FILTER (WHERE release_year IS NULL) AS BIGINT) AS filled_rows,
       CAST(count(*) AS BIGINT) AS rows
FROM j
"""

DROP_INCOMPLETE_SQL = _JOINED_SQL + """
SELECT user_id, movie_id, rating, ts, filled AS release_year, CAST(engagement AS BIGINT) AS engagement FROM t
"""

FIT_SCALER_SQL = _JOINED_SQL + """
SELECT mean, sd, scale, CAST(n AS BIGINT) AS rows FROM s
"""

STANDARDIZE_SQL = _JOINED_SQL + """
SELECT y.movie_id, CAST(coalesce(y.release_year, m.med) AS DOUBLE) AS release_year,
       (coalesce(y.release_year, m.med) - s.mean) / s.scale AS scaled_year
FROM y, m, s
"""

_VOCABULARY_SQL = """
WITH v AS (
  SELECT DISTINCT 'gender' AS feature, gender AS value, CAST(NULL AS BIGINT) AS num FROM users
  UNION ALL SELECT DISTINCT 'age', CAST(age AS VARCHAR), age FROM users
  UNION ALL SELECT DISTINCT 'occupation', occupation, CAST(NULL AS BIGINT) FROM users),
voc AS (
  SELECT feature, value,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY value IS NULL, num, value) - 1 AS BIGINT) AS position
  FROM v)
"""

FIT_VOCABULARY_SQL = _VOCABULARY_SQL + "SELECT feature, position, value FROM voc"

_FEATURE_NAMES_SQL = """
blocks AS (SELECT *, CASE feature WHEN 'gender' THEN 0 WHEN 'age' THEN 1 ELSE 2 END AS b FROM voc),
sz AS (SELECT b, count(*) AS n FROM blocks GROUP BY b),
off AS (SELECT b, coalesce(sum(n) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
        FROM sz),
genres AS (SELECT * FROM (VALUES (1, 'Action'), (2, 'Adventure'), (3, 'Animation'), (4, 'Children''s'),
  (5, 'Comedy'), (6, 'Crime'), (7, 'Documentary'), (8, 'Drama'), (9, 'Fantasy'), (10, 'Film-Noir'),
  (11, 'Horror'), (12, 'Musical'), (13, 'Mystery'), (14, 'Romance'), (15, 'Sci-Fi'), (16, 'Thriller'),
  (17, 'War'), (18, 'Western'), (19, 'unknown')) g(position, name)),
names AS (
  SELECT CAST(0 AS BIGINT) AS position, 'ReleaseYear' AS name, 'year' AS block
  UNION ALL SELECT CAST(position AS BIGINT), name, 'genre' FROM genres
  UNION ALL
  SELECT CAST(20 + off.o + blocks.position AS BIGINT),
         CASE blocks.feature WHEN 'gender' THEN 'Gender_' WHEN 'age' THEN 'Age_' ELSE 'Occupation_' END
           || coalesce(blocks.value, 'None'),
         blocks.feature
  FROM blocks JOIN off ON blocks.b = off.b)
"""

ASSEMBLE_FEATURES_SQL = _VOCABULARY_SQL.rstrip() + ",\n" + _FEATURE_NAMES_SQL.strip() + "\nSELECT * FROM names\n"

CHECK_TRAINING_TABLE_SQL = _VOCABULARY_SQL.rstrip() + ",\n" + _JOINED_SQL.strip()[len("WITH "):] + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(sum(engagement) AS BIGINT) AS positives,
       CAST(count(*) - sum(engagement) AS BIGINT) AS negatives,
       CAST(20 + (SELECT count(*) FROM voc) AS BIGINT) AS features
FROM t
"""


def _ctes(*parts: str) -> str:
    """Join WITH clauses: the first keeps its WITH, the others are appended."""
    bodies = [p.strip() for p in parts]
    out = bodies[0]
    for b in bodies[1:]:
        out += ",\n" + (b[len("WITH "):] if b.startswith("WITH ") else b)
    return out + "\n"


_VOCABULARY_LISTS_SQL = """
lists AS (
  SELECT (SELECT list(value ORDER BY position) FROM voc WHERE feature = 'gender') AS gl,
         (SELECT list(value ORDER BY position) FROM voc WHERE feature = 'age') AS al,
         (SELECT list(value ORDER BY position) FROM voc WHERE feature = 'occupation') AS ol)
"""


def _user_vector_sql(gender: str, age: str, occupation: str) -> str:
    def block(values: str, value: str) -> str:
        return (f"list_transform({values}, lambda x: CAST(CASE WHEN {value} IS NOT DISTINCT FROM x "
                f"THEN 1 ELSE 0 END AS DOUBLE))")
    return (f"list_concat({block('lists.gl', gender)}, {block('lists.al', f'CAST({age} AS VARCHAR)')}, "
            f"{block('lists.ol', occupation)})")


# Genre flag columns in genre vocabulary order (code-point order of the names).
_GENRE_FLAGS_IN_VOCABULARY_ORDER = [
    "action", "adventure", "animation", "childrens", "comedy", "crime", "documentary", "drama",
    "fantasy", "film_noir", "horror", "musical", "mystery", "romance", "sci_fi", "thriller", "war",
    "western", "unknown",
]

ONE_HOT_SQL = _ctes(_VOCABULARY_SQL, _VOCABULARY_LISTS_SQL) + f"""
SELECT u.user_id, {_user_vector_sql("u.gender", "u.age", "u.occupation")} AS user_vector
FROM users u, lists
"""

_TRAINING_ROWS_SQL = _ctes(_VOCABULARY_SQL, _VOCABULARY_LISTS_SQL, f"""
y AS (
  SELECT movie_id,
         CASE WHEN release_date IS NULL OR release_date = '' THEN NULL
              ELSE year(strptime(release_date, '%d-%b-%Y')) END AS release_year,
         [{", ".join(f"CAST(CASE WHEN {c} = 1 THEN 1 ELSE 0 END AS DOUBLE)" for c in _GENRE_FLAGS_IN_VOCABULARY_ORDER)}] AS g
  FROM movies),
j AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, y.release_year, y.g, u.gender, u.age, u.occupation,
         CAST(CASE WHEN r.rating >= 4 THEN 1 ELSE 0 END AS BIGINT) AS engagement
  FROM ratings r JOIN y ON r.movie_id = y.movie_id JOIN users u ON r.user_id = u.user_id),
m AS (SELECT quantile_cont(release_year, 0.5) AS med FROM j),
tt AS (
  SELECT j.user_id, j.movie_id, j.rating, j.ts,
         list_concat([CAST(coalesce(j.release_year, m.med) AS DOUBLE)], j.g,
                     {_user_vector_sql("j.gender", "j.age", "j.occupation")}) AS features,
         j.engagement
  FROM j, m, lists WHERE coalesce(j.release_year, m.med) IS NOT NULL)
""")

BUILD_TRAINING_TABLE_SQL = _TRAINING_ROWS_SQL + "SELECT * FROM tt"

INPUT_EXAMPLE_SQL = _TRAINING_ROWS_SQL + """
SELECT user_id, movie_id, ts, features, CAST(len(features) AS BIGINT) AS feature_count
FROM tt
ORDER BY ts NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST, features
LIMIT 1
"""
