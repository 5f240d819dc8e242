"""Ingest of dataset archives delivered as lines (``archive_lines``).

Each archive holds one small dataset in ``rset/`` or ``rset/rset/``; the
ratings (``u.data``), movies (``u.item``) and users (``u.user``) members of
that folder are parsed into typed rows with explicit schemas, malformed lines
are quarantined with their archive and line number, and archives without a
ratings file are listed as failures without stopping the others.

Archives delivered twice repeat every line; each (archive, member, line) is
taken once. Parsing is per-line native expressions (decode, split, regex
checks, ``try_cast``), so it runs in whole-stage codegen on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelspark.config import GENRE_FLAG_COLUMNS

# Dataset folders, in order of preference.
DATASET_FOLDERS = ["rset/", "rset/rset/"]

MOVIE_FIELDS = ["movie_id", "title", "release_date", "video_release_date", "url"] + GENRE_FLAG_COLUMNS

_DIGITS = r"^[0-9]+\z"
_INTEGER = r"^-?[0-9]+\z"


def scan_archive(lines: DataFrame) -> DataFrame:
    """One row per archive: its dataset folder (``rset/`` before
    ``rset/rset/``), whether one was found, and the distinct line count of
    the folder's ``u.data`` (blank lines included)."""
    member = F.col("member")
    found_in = [member == f"{folder}u.data" for folder in DATASET_FOLDERS]
    per_archive = lines.groupBy("archive").agg(
        *[F.max(m.cast("int")).alias(f"_has{i}") for i, m in enumerate(found_in)],
        *[F.count_distinct(F.when(m, F.col("line_no"))).alias(f"_n{i}") for i, m in enumerate(found_in)],
    )
    folder = F.lit(None).cast("string")
    data_lines = F.lit(None).cast("bigint")
    for i in reversed(range(len(DATASET_FOLDERS))):
        has = F.col(f"_has{i}") == 1
        folder = F.when(has, F.lit(DATASET_FOLDERS[i])).otherwise(folder)
        data_lines = F.when(has, F.col(f"_n{i}").cast("bigint")).otherwise(data_lines)
    return per_archive.select(
        "archive", folder.alias("folder"), folder.isNotNull().alias("found"), data_lines.alias("data_lines")
    )


def member_lines(lines: DataFrame, folders: DataFrame, name: str) -> DataFrame:
    """Lines of member ``<folder><name>`` of each archive with a folder, each
    (archive, line_no) once."""
    wanted = folders.where(F.col("found")).select(
        "archive", F.concat(F.col("folder"), F.lit(name)).alias("member")
    )
    return (
        lines.join(wanted, ["archive", "member"], "inner")
        .dropDuplicates(["archive", "member", "line_no"])
    )


def dataset_lines(lines: DataFrame, folders: DataFrame, names=("u.data", "u.item", "u.user")) -> DataFrame:
    """Lines of every member ``<folder><name>`` of each archive with a folder,
    each (archive, member, line_no) once, with the member's base name in
    ``name``: one join and one de-duplication for all members together."""
    wanted = folders.where(F.col("found")).select(
        "archive", "folder", F.explode(F.array(*[F.lit(n) for n in names])).alias("name")
    ).select("archive", "name", F.concat(F.col("folder"), F.col("name")).alias("member"))
    return (
        lines.join(wanted, ["archive", "member"], "inner")
        .dropDuplicates(["archive", "member", "line_no"])
    )


def _text(line: Column, charset: str) -> Column:
    """Decode bytes and drop one trailing carriage return.

    Decoding never fails, so it is safe wherever Catalyst places it:
    ISO-8859-1 maps every byte to one character (ASCII files are decoded the
    same way, and a non-ASCII byte then fails the field checks), and UTF-8 is
    read with a plain cast, which keeps malformed bytes out of any error.
    """
    text = line.cast("string") if charset == "UTF-8" else F.decode(line, "ISO-8859-1")
    return F.regexp_replace(text, r"\r\z", "")


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_ratings(member: DataFrame) -> DataFrame:
    """``u.data`` lines as typed columns, and whether each is ``valid``: four tab-separated runs of digits."""
    parts = F.split(_text(F.col("line"), "ISO-8859-1"), "\t", -1)
    names = ["user_id", "movie_id", "rating", "ts"]
    typed = member.select(
        "archive", "member", "line_no", "line",
        *[F.get(parts, i).try_cast("bigint").alias(n) for i, n in enumerate(names)],
        (F.size(parts) == 4).alias("_four"),
        F.forall(parts, lambda p: p.rlike(_DIGITS)).alias("_digits"),
    )
    ok = F.col("_four") & F.col("_digits")
    for n in names:
        ok = ok & F.col(n).isNotNull()
    return typed.select("archive", "member", "line_no", "line", *names, F.coalesce(ok, F.lit(False)).alias("valid"))


def parse_movies(member: DataFrame) -> DataFrame:
    """``u.item`` lines as typed columns, and whether each is ``valid``: ISO-8859-1, pipe-separated, 24
    fields, integer id and flags. Short lines are padded with nulls, an empty
    field is null, and fields beyond the 24th are ignored."""
    parts = F.split(_text(F.col("line"), "ISO-8859-1"), r"\|", -1)
    fields = [_blank_to_null(F.get(parts, i)) for i in range(len(MOVIE_FIELDS))]
    flag_checks = [
        (F.size(parts) <= i) | (F.get(parts, i) == "") | F.get(parts, i).try_cast("bigint").isNotNull() & F.get(parts, i).rlike(_INTEGER)
        for i in range(5, len(MOVIE_FIELDS))
    ]
    typed = member.select(
        "archive", "member", "line_no", "line",
        *[(f.try_cast("bigint") if n == "movie_id" or n in GENRE_FLAG_COLUMNS else f).alias(n)
          for f, n in zip(fields, MOVIE_FIELDS)],
        F.get(parts, 0).rlike(_INTEGER).alias("_shape"),
        F.array(*flag_checks).alias("_flags"),
    )
    ok = (F.col("_shape") & F.forall("_flags", lambda x: x) & F.col("movie_id").isNotNull())
    return typed.select("archive", "member", "line_no", "line", *MOVIE_FIELDS, F.coalesce(ok, F.lit(False)).alias("valid"))


def parse_users(member: DataFrame) -> DataFrame:
    """``u.user`` lines as typed columns, and whether each is ``valid``: UTF-8,
    five pipe-separated fields, integer id and age; text fields kept exactly, empty as null."""
    parts = F.split(_text(F.col("line"), "UTF-8"), r"\|", -1)
    typed = member.select(
        "archive", "member", "line_no", "line",
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("age"),
        _blank_to_null(F.get(parts, 2)).alias("gender"),
        _blank_to_null(F.get(parts, 3)).alias("occupation"),
        _blank_to_null(F.get(parts, 4)).alias("zip"),
        ((F.size(parts) == 5) & F.get(parts, 0).rlike(_INTEGER) & F.get(parts, 1).rlike(_INTEGER)).alias("_shape"),
    )
    ok = F.col("_shape") & F.col("user_id").isNotNull() & F.col("age").isNotNull()
    return typed.select("archive", "member", "line_no", "line", "user_id", "age", "gender", "occupation", "zip", F.coalesce(ok, F.lit(False)).alias("valid"))


PARSERS = {"u.data": parse_ratings, "u.item": parse_movies, "u.user": parse_users}


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of parsed lines; rejects keep the line as it came."""
    rows = parsed.where("valid").drop("member", "line", "valid")
    return rows, parsed.where("NOT valid").select("archive", "member", "line_no", "line")


def scan_member(lines: DataFrame, name: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of member ``name`` (``u.data``, ``u.item`` or
    ``u.user``) of every archive's dataset folder.

    With ``path``, a new folder, one pass that parses each line once writes both
    there, and they are read back from it.
    """
    parsed = PARSERS[name](member_lines(lines, scan_archive(lines), name))
    if path:
        kept = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
        kept.write.partitionBy("valid").parquet(path)
        parsed = lines.sparkSession.read.schema(kept.schema).parquet(path)
    return split_parsed(parsed)


MANIFEST_SCHEMA = "archive STRING, load STRING"
TABLE_SCHEMAS = {
    "ratings": "line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating BIGINT, ts BIGINT",
    "movies": "line_no BIGINT, " + ", ".join(
        f"{c} BIGINT" if c == "movie_id" or c in GENRE_FLAG_COLUMNS else f"{c} STRING" for c in MOVIE_FIELDS),
    "users": "line_no BIGINT, user_id BIGINT, age BIGINT, gender STRING, occupation STRING, zip STRING",
    "rejects": "member STRING, line_no BIGINT, line BINARY",
}


def _manifest(spark, output: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output}/loaded")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def loaded_table(spark, output: str, table: str) -> DataFrame:
    """A loaded table (``ratings``, ``movies``, ``users`` or ``rejects``) with
    its ``archive`` column: only rows of committed loads, one load per archive."""
    schema = f"{TABLE_SCHEMAS[table]}, load STRING, archive STRING"
    try:
        rows = spark.read.schema(schema).parquet(f"{output}/{table}")
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    committed = _manifest(spark, output)
    return rows.join(committed, ["archive", "load"], "left_semi").drop("load")


def load_dataset(lines: DataFrame, output: str) -> DataFrame:
    """Parse every archive's dataset into typed ``ratings``, ``movies`` and
    ``users`` tables plus ``rejects`` under ``output`` (partitioned by load), list archives without a dataset folder in ``failures``, and
    return per-archive counts.

    Restartable without deleting anything: each run writes into new
    ``load=<id>`` folders and then records its archives in the ``loaded``
    manifest; archives already recorded are skipped, and readers
    (:func:`loaded_table`) only see recorded loads, so an interrupted run
    leaves nothing visible and a rerun never loads an archive twice.
    """
    import uuid

    spark = lines.sparkSession
    load = f"L{uuid.uuid4().hex}"
    folders = scan_archive(lines)
    folders.where(~F.col("found")).select("archive").write.mode("error").parquet(f"{output}/failures/load={load}")
    # The archives still to load, fixed once (checkpointed) so that every
    # write below and the manifest append see the same list.
    todo = folders.where(F.col("found")).join(
        _manifest(spark, output).select("archive"), "archive", "left_anti").checkpoint(eager=True)
    pending = lines.join(todo.select("archive"), "archive", "left_semi")
    # The three members' lines, de-duplicated once and checkpointed: each
    # table and the rejects are parsed from this copy, not from the input.
    members = dataset_lines(pending, todo).checkpoint(eager=True)

    rejects = []
    for name, table in (("u.data", "ratings"), ("u.item", "movies"), ("u.user", "users")):
        rows, bad = split_parsed(PARSERS[name](members.where(F.col("name") == name)))
        rows.write.mode("error").parquet(f"{output}/{table}/load={load}")
        rejects.append(bad)
    all_rejects = rejects[0].unionByName(rejects[1]).unionByName(rejects[2])
    all_rejects.write.mode("error").parquet(f"{output}/rejects/load={load}")
    todo.select("archive", F.lit(load).alias("load")).write.mode("append").parquet(f"{output}/loaded")
    return load_report(spark, output, folders)


def load_report(spark, output: str, folders: DataFrame) -> DataFrame:
    """Rows written per archive with a folder, from the committed tables."""
    report = folders.where(F.col("found")).select("archive")
    for table, column in (("ratings", "ratings_rows"), ("movies", "movies_rows"),
                          ("users", "users_rows"), ("rejects", "rejected_lines")):
        counts = loaded_table(spark, output, table).groupBy("archive").agg(F.count("*").alias(column))
        report = report.join(counts, "archive", "left")
    return report.select(
        "archive", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("ratings_rows", "movies_rows", "users_rows", "rejected_lines")]
    )


SCAN_ARCHIVE_SQL = """
WITH a AS (
  SELECT archive,
         max(CASE WHEN member = 'rset/u.data' THEN 1 ELSE 0 END) AS h1,
         max(CASE WHEN member = 'rset/rset/u.data' THEN 1 ELSE 0 END) AS h2,
         count(DISTINCT CASE WHEN member = 'rset/u.data' THEN line_no END) AS n1,
         count(DISTINCT CASE WHEN member = 'rset/rset/u.data' THEN line_no END) AS n2
  FROM archive_lines GROUP BY archive)
SELECT archive,
       CASE WHEN h1 = 1 THEN 'rset/' WHEN h2 = 1 THEN 'rset/rset/' END AS folder,
       (h1 = 1 OR h2 = 1) AS found,
       CAST(CASE WHEN h1 = 1 THEN n1 WHEN h2 = 1 THEN n2 END AS BIGINT) AS data_lines
FROM a
"""

_FOLDER_LINES_SQL = """
WITH a AS (
  SELECT archive,
         CASE WHEN max(CASE WHEN member = 'rset/u.data' THEN 1 ELSE 0 END) = 1 THEN 'rset/'
              WHEN max(CASE WHEN member = 'rset/rset/u.data' THEN 1 ELSE 0 END) = 1 THEN 'rset/rset/'
         END AS folder
  FROM archive_lines GROUP BY archive),
l AS (
  SELECT DISTINCT l.archive, l.member, l.line_no, l.line
  FROM archive_lines l JOIN a ON l.archive = a.archive AND l.member = a.folder || '{member}'),
t AS (SELECT archive, line_no, regexp_replace(decode(line), '\r$', '') AS s FROM l)
"""

SCAN_RATINGS_SQL = _FOLDER_LINES_SQL.format(member="u.data") + """,
p AS (SELECT archive, line_no, string_split(s, chr(9)) AS f FROM t)
SELECT archive, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(f[3] AS BIGINT) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM p
WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
  AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
"""

SCAN_USERS_SQL = _FOLDER_LINES_SQL.format(member="u.user") + """,
p AS (SELECT archive, line_no, string_split(s, '|') AS f FROM t)
SELECT archive, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS age,
       nullif(f[3], '') AS gender, nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip
FROM p
WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
"""
