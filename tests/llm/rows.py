"""Small corpora made up for the tests, with plain re-implementations to compare with."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, id string, crc int, record string, score string, bucket string"

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def odd_texts() -> list[str | None]:
    """Nulls, blanks, short, long and repetitive texts, other scripts, shared passages."""
    rng = random.Random(5)
    pool = [f"{a}{b}" for a in ("ka", "mo", "ri", "Te", "sü", "né") for b in ("lan", "dor", "vik", "sha.", "tum,")]
    prose = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    shared = prose(45)
    return [
        None, "", "  \n\t ", "one", "two words", "日本語 のテキスト 😀", "12 34 --- !!", prose(19), prose(20), prose(21),
        shared, f"{prose(30)}\n{shared}\n\n{prose(12)}", f"{shared} {shared}  {prose(3)}", prose(4000), "same " * 300,
        "\n".join([prose(6)] * 5), shared, shared.upper(), prose(60) + "\x00\x1c end",
    ]


def odd_documents(spark):
    """Documents with null and repeated ids, repeated rows, and columns named like those of results."""
    rows = [(i, text, None if i % 5 == 0 else "xx", "a", i, "b", None, "c") for i, text in enumerate(odd_texts())]
    rows += [rows[11], rows[12], (None, rows[10][1], *rows[10][2:]), (None, "no id here", *rows[3][2:]), (4, "another text under a known id", *rows[4][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
