"""Labelling, catalogue derivations and the three equi-joins of training data.

Joins are equi-joins that hash the catalogue (see ``catalogue``). Adaptive skew
handling splits the partition of the hot movie. Duplicate catalogue keys multiply
rows and null keys match nothing, exactly as SQL equi-joins do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.config import ENGAGEMENT_THRESHOLD, GENRE_FLAG_COLUMNS
from reelspark.functions.dates import release_year
from reelspark.functions.genres import genre_indicators, split_tags, tags_string

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
USER_COLUMNS = ["age", "gender", "occupation", "zip"]


def engagement(rating: str = "rating", threshold: int = ENGAGEMENT_THRESHOLD):
    """1 when the rating is at least ``threshold``, else 0; a null rating gives 0."""
    return F.when(F.col(rating) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def label_engagement(ratings: DataFrame, threshold: int = ENGAGEMENT_THRESHOLD) -> DataFrame:
    """Every rating with its 0/1 engagement label; no range check on ratings."""
    return ratings.select(*RATING_COLUMNS, engagement("rating", threshold).alias("engagement"))


def catalogue(df: DataFrame) -> DataFrame:
    """The movies' or users' side of a join with ratings.

    Each task hashes its share of the catalogue and streams the ratings past it.
    Ratings are never sorted, which takes memory for all of a task's ratings, and no
    process holds the whole catalogue, which a broadcast needs: compressed files make
    a catalogue look many times smaller than it is in memory.
    """
    return df.hint("shuffle_hash")


def join_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with the title and genre flags of their movie (inner join)."""
    dim = movies.select("movie_id", "title", *GENRE_FLAG_COLUMNS)
    return ratings.select(*RATING_COLUMNS).join(catalogue(dim), "movie_id", "inner").select(
        *RATING_COLUMNS, "title", *GENRE_FLAG_COLUMNS
    )


def join_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings with their rater's demographics (inner join), values unchanged."""
    dim = users.select("user_id", *USER_COLUMNS)
    return ratings.select(*RATING_COLUMNS).join(catalogue(dim), "user_id", "inner").select(
        *RATING_COLUMNS, *USER_COLUMNS
    )


def movie_years(movies: DataFrame) -> DataFrame:
    """The movie year table: one ``(movie_id, release_year)`` per movies row."""
    return movies.select("movie_id", release_year(F.col("release_date")).alias("release_year"))


def join_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with their movie's release year (left join: no rating is lost)."""
    years = movie_years(movies)
    return ratings.select(*RATING_COLUMNS).join(catalogue(years), "movie_id", "left").select(
        *RATING_COLUMNS, "release_year"
    )


def project_columns(movies: DataFrame) -> DataFrame:
    """The catalogue columns that training keeps: ``movie_id`` and ``title``."""
    return movies.select("movie_id", "title")


def flags_to_tags(movies: DataFrame) -> DataFrame:
    """Each movie's genre flags as one pipe-joined string of names."""
    return movies.select("movie_id", tags_string().alias("genres"))


def split_tags_table(movies: DataFrame) -> DataFrame:
    """Each movie's tag string split back into a list of names."""
    return flags_to_tags(movies).select("movie_id", split_tags(F.col("genres")).alias("tags"))


def multi_hot(movies: DataFrame) -> DataFrame:
    """Each movie's tag list as 19 0/1 indicators over the genre vocabulary."""
    return split_tags_table(movies).select(
        "movie_id", genre_indicators(F.col("tags"), as_double=False).alias("genre_vector")
    )


def label_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per engagement label, ranked largest first (label 0 first on a tie).

    The ranking window runs over the aggregated labels only (at most two rows).
    """
    counts = label_engagement(ratings).groupBy("engagement").agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc("engagement"))
    return counts.select("engagement", "rows", F.row_number().over(order).cast("bigint").alias("rank"))


def joined_rows(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings inner-joined to movies (non-null id) and users, with engagement
    and the matched movie's release year."""
    years = movie_years(movies)
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .select(*RATING_COLUMNS, engagement().alias("engagement"))
        .join(catalogue(years), "movie_id", "inner")
        .join(catalogue(users.select("user_id")), "user_id", "inner")
        .select(*RATING_COLUMNS, "engagement", "release_year")
    )


LABEL_ENGAGEMENT_SQL = """
SELECT user_id, movie_id, rating, ts,
       CAST(CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS BIGINT) AS engagement
FROM ratings
"""

JOIN_MOVIES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.unknown, m.action, m.adventure,
       m.animation, m.childrens, m.comedy, m.crime, m.documentary, m.drama, m.fantasy,
       m.film_noir, m.horror, m.musical, m.mystery, m.romance, m.sci_fi, m.thriller, m.war,
       m.western
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
"""

JOIN_USERS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, u.age, u.gender, u.occupation, u.zip
FROM ratings r JOIN users u ON r.user_id = u.user_id
"""

MOVIE_YEAR_SQL = """
SELECT movie_id,
       CAST(CASE WHEN release_date IS NULL OR release_date = '' THEN NULL
                 ELSE year(strptime(release_date, '%d-%b-%Y')) END AS BIGINT) AS release_year
FROM movies
"""

JOIN_RELEASE_YEAR_SQL = f"""
WITH years AS ({MOVIE_YEAR_SQL})
SELECT r.user_id, r.movie_id, r.rating, r.ts, y.release_year
FROM ratings r LEFT JOIN years y ON r.movie_id = y.movie_id
"""

PROJECT_COLUMNS_SQL = "SELECT movie_id, title FROM movies"

_TAG_PARTS = ", ".join(
    f"CASE WHEN {col} = 1 THEN '{name}' END"
    for col, name in [
        ("action", "Action"), ("adventure", "Adventure"), ("animation", "Animation"),
        ("childrens", "Children''s"), ("comedy", "Comedy"), ("crime", "Crime"),
        ("documentary", "Documentary"), ("drama", "Drama"), ("fantasy", "Fantasy"),
        ("film_noir", "Film-Noir"), ("horror", "Horror"), ("musical", "Musical"),
        ("mystery", "Mystery"), ("romance", "Romance"), ("sci_fi", "Sci-Fi"),
        ("thriller", "Thriller"), ("war", "War"), ("western", "Western"), ("unknown", "unknown"),
    ]
)

FLAGS_TO_TAGS_SQL = f"""
SELECT movie_id, concat_ws('|', {_TAG_PARTS}) AS genres FROM movies
"""

SPLIT_TAGS_SQL = f"""
SELECT movie_id, string_split(concat_ws('|', {_TAG_PARTS}), '|') AS tags FROM movies
"""

MULTI_HOT_SQL = f"""
WITH t AS (SELECT movie_id, string_split(concat_ws('|', {_TAG_PARTS}), '|') AS tags FROM movies)
SELECT movie_id, [CAST(list_contains(tags, g) AS BIGINT) FOR g IN
    ['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary',
     'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
     'Thriller', 'War', 'Western', 'unknown']] AS genre_vector
FROM t
"""

LABEL_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT CAST(CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS BIGINT) AS engagement, count(*) AS rows
  FROM ratings GROUP BY 1)
SELECT engagement, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, engagement ASC) AS BIGINT) AS rank
FROM c
"""
