"""Archive ingest and publishing on made-up archive lines."""

import os

from reelspark.sources import archive, publish
from reelspark.sources.tables import ARCHIVE_LINES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA

FLAGS = "|".join(["0"] * 18 + ["1"])


def lines_of(name, member, texts):
    return [(name, member, i + 1, t) for i, t in enumerate(texts)]


def made_up_archives():
    """Made-up archives: one in rset/, one in rset/rset/ delivered twice, one
    with a ratings file only at the root plus a resource-fork entry."""
    a = (
        lines_of("a.zip", "rset/u.data", [b"1\t10\t4\t880000000", b"2\t10\t5\t880000001\r", b"",
                                          b"3\tx\t4\t1", b"4\t11\t3"])
        + lines_of("a.zip", "rset/u.item", [b"10|Caf\xe9 Nine (1971)|4-Feb-1971||http://x?a,b|" + FLAGS.encode(),
                                            b"11|Short (1990)|1-Jan-1990", b"zz|Bad|1-Jan-1990"])
        + lines_of("a.zip", "rset/u.user", [b"1|25|F|none|01234", b"2|30|M|other|A1B2C\r", b"x|1|M|a|b",
                                            b"3|40|M|other"])
        + lines_of("a.zip", "rset/README", [b"readme"])
    )
    b_once = (
        lines_of("b.zip", "rset/rset/u.data", [b"5\t6\t2\t1000"])
        + lines_of("b.zip", "rset/rset/u.user", [b"5|33|F|artist|99999"])
        + lines_of("b.zip", "rset/rset/u.item", [b"6|Film (2000)|01-Mar-2000|||" + FLAGS.encode()])
    )
    c = lines_of("c.zip", "u.data", [b"1\t2\t3\t4"]) + lines_of("c.zip", "__MACOSX/rset/._u.data", [b"\x00\x05"])
    return a + b_once + b_once + c


def test_scan_archive_and_members(spark):
    df = spark.createDataFrame(made_up_archives(), ARCHIVE_LINES_SCHEMA)
    folders = {r.archive: (r.folder, r.found, r.data_lines) for r in archive.scan_archive(df).collect()}
    assert folders == {"a.zip": ("rset/", True, 5), "b.zip": ("rset/rset/", True, 1), "c.zip": (None, False, None)}

    ratings, bad = archive.scan_member(df, "u.data")
    got = sorted((r.archive, r.line_no, r.user_id, r.movie_id, r.rating, r.ts) for r in ratings.collect())
    assert got == [("a.zip", 1, 1, 10, 4, 880000000), ("a.zip", 2, 2, 10, 5, 880000001), ("b.zip", 1, 5, 6, 2, 1000)]
    assert sorted((r.archive, r.line_no) for r in bad.collect()) == [("a.zip", 3), ("a.zip", 4), ("a.zip", 5)]

    movies, bad_movies = archive.scan_member(df, "u.item")
    m = {r.movie_id: r for r in movies.collect()}
    assert m[10].title == "Café Nine (1971)" and m[10].video_release_date is None and m[10].unknown == 0
    assert m[10].url == "http://x?a,b" and m[10].western == 1
    assert m[11].release_date == "1-Jan-1990" and m[11].action is None
    assert [r.line_no for r in bad_movies.collect()] == [3]

    users, bad_users = archive.scan_member(df, "u.user")
    u = {r.user_id: r for r in users.collect()}
    assert u[1].zip == "01234" and u[1].occupation == "none" and u[2].zip == "A1B2C"
    assert sorted(r.line_no for r in bad_users.collect()) == [3, 4]


def test_written_scans_equal_plain_ones(spark, scratch):
    df = spark.createDataFrame(made_up_archives(), ARCHIVE_LINES_SCHEMA)
    for name in ("u.data", "u.item", "u.user"):
        for plain, written in zip(archive.scan_member(df, name), archive.scan_member(df, name, f"{scratch}/{name}")):
            assert plain.columns == written.columns and plain.count()
            assert sorted(map(repr, plain.collect())) == sorted(map(repr, written.collect()))


def test_load_dataset_is_restartable(spark, scratch):
    df = spark.createDataFrame(made_up_archives(), ARCHIVE_LINES_SCHEMA)
    out = os.path.join(scratch, "dataset")
    first = {r.archive: tuple(r)[1:] for r in archive.load_dataset(df, out).collect()}
    assert first == {"a.zip": (2, 2, 2, 6), "b.zip": (1, 1, 1, 0)}
    second = {r.archive: tuple(r)[1:] for r in archive.load_dataset(df, out).collect()}
    assert second == first
    assert archive.loaded_table(spark, out, "ratings").count() == 3
    assert {r.archive for r in spark.read.parquet(os.path.join(out, "failures")).collect()} == {"c.zip"}


def test_publish_and_list(spark, scratch):
    ratings = spark.createDataFrame([(1, 2, 3, 4), (1, 2, 3, 4), (5, None, None, 6)], RATINGS_SCHEMA)
    users = spark.createDataFrame([(1, 20, "F", "none", "01234")], USERS_SCHEMA)
    prefix = os.path.join(scratch, "published")
    report = {r.table: (r.rows, r.ok) for r in publish.publish_tables(spark, {"ratings": ratings, "users": users}, prefix).collect()}
    assert report == {"ratings": (3, True), "users": (1, True)}
    listing = {r.table: r for r in publish.list_published(spark, prefix).collect()}
    assert listing["ratings"].present and listing["ratings"].files >= 1 and listing["ratings"].size_mib > 0
    assert not listing["movies"].present and listing["movies"].files == 0 and listing["movies"].size_mib == 0
    again = {r.table: (r.rows, r.ok) for r in publish.publish_tables(spark, {"ratings": ratings}, prefix).collect()}
    assert again == {"ratings": (3, True)}
    assert spark.read.parquet(os.path.join(prefix, "ratings")).count() == 3


def test_fingerprint_separates_null_positions(spark):
    a = spark.createDataFrame([(1, None), (None, 1)], "x long, y long")
    b = spark.createDataFrame([(1, None), (1, None)], "x long, y long")
    assert publish.fingerprint(a) != publish.fingerprint(b)


def test_publishing_changed_data_replaces_it_for_readers(spark, scratch):
    prefix = os.path.join(scratch, "published")
    first, other = ([(1, 2, 3, 4), (5, 6, 7, 8)], [(9, 9, 9, 9)])
    for rows in (first, other, other, first):
        table = spark.createDataFrame(rows, RATINGS_SCHEMA)
        assert tuple(publish.publish_tables(spark, {"ratings": table}, prefix).first()) == ("ratings", len(rows), True)
        assert sorted(map(tuple, publish.read_published(spark, prefix, "ratings", table.schema).collect())) == rows
    assert len([f for f in os.listdir(os.path.join(prefix, "ratings")) if f.startswith("version=")]) == 3
    assert publish.list_published(spark, prefix).where("table = 'ratings'").first().size_mib < 0.01


def test_ratings_digits_and_movie_fields(spark):
    lines = (
        lines_of("a.zip", "rset/u.data", [b"1\r\t2\t3\t4", b"1\t2\t3\t4\r\r", b"1\t2\t3\t4\r"])
        + lines_of("a.zip", "rset/u.item", [b"1|Empty flag|||" + b"|" + b"|".join([b""] * 19), b"2|Extra field||||" + FLAGS.encode() + b"|more", b"3|Bad flag||||x"])
    )
    df = spark.createDataFrame(lines, ARCHIVE_LINES_SCHEMA)
    rows, rejects = archive.scan_member(df, "u.data")
    assert [r.line_no for r in rows.collect()] == [3] and sorted(r.line_no for r in rejects.collect()) == [1, 2]
    rows, rejects = archive.scan_member(df, "u.item")
    movies = {r.movie_id: r for r in rows.collect()}
    assert sorted(movies) == [1, 2] and movies[1].action is None and movies[2].western == 1
    assert [r.line_no for r in rejects.collect()] == [3]


def test_publishing_after_an_interrupted_write(spark, scratch):
    prefix = os.path.join(scratch, "published")
    os.makedirs(os.path.join(prefix, "ratings", "_temporary", "0"))
    table = spark.createDataFrame([(1, 2, 3, 4)], RATINGS_SCHEMA)
    assert tuple(publish.publish_tables(spark, {"ratings": table}, prefix).first()) == ("ratings", 1, True)


def test_fold_files(spark, scratch):
    from reelspark.plans.fold_files import make_fold_files
    from reelspark.sources.storage import read_current

    rows = [(u, (u * 7 + t) % 11, 1 + t % 5, 1000 - t * 13 + u) for u in range(1, 5) for t in range(24)]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    first = {r.name: r.rows for r in make_fold_files(ratings, f"{scratch}/splits").collect()}
    assert len(first) == 14
    read = lambda name: [tuple(r) for r in read_current(spark, f"{scratch}/splits/{name}", ratings.schema).collect()]
    for name in ("u1", "u2", "u3", "u4", "u5", "ua", "ub"):
        base, test = read(f"{name}.base"), read(f"{name}.test")
        assert all([r[:2] for r in side] == sorted(r[:2] for r in side) for side in (base, test))
        assert sorted(base + test) == sorted(rows) and (len(base), len(test)) == (first[f"{name}.base"], first[f"{name}.test"])
    assert sorted(r for i in range(1, 6) for r in read(f"u{i}.test")) == sorted(rows)
    assert len(read("ua.test")) == len(read("ub.test")) == 40
    assert {r.name: r.rows for r in make_fold_files(ratings, f"{scratch}/splits").collect()} == first
    assert sorted(read("u1.base") + read("u1.test")) == sorted(rows)
    fewer = ratings.where("user_id < 3")
    make_fold_files(fewer, f"{scratch}/splits")
    assert sorted(read("u1.base") + read("u1.test")) == sorted(r for r in rows if r[0] < 3)
