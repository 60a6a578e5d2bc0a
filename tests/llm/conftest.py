"""Documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies int, fingerprint string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    sounds = {"en": "the and of ing tion er", "de": "der und ein sch keit ung", "fr": "les eau que oux é ment"}
    rows = []
    for i in range(120):
        lang = list(sounds)[i % 3]
        parts = sounds[lang].split()
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 120))]
        lines = [" ".join(words[j:j + 12]) for j in range(0, len(words), 12)]
        if i % 5 == 0:
            lines.insert(rng.randint(0, len(lines)), " Shared  LINE\t" if i % 2 else "shared  line")
        rows.append((i, "\n".join(lines), lang, f"s{i % 4}"))
    first = rows[0][1]
    rows += [(200, None, None, None), (201, "", "en", "s0"), (202, " \n\t ", "en", None), (203, "1234 !!", None, "s1"),
             (204, first, "en", "s0"), (205, first + " more", "en", "s0"), (206, "é" * 3, "fr", "s2"), (207, "\U0001F600 ​ x", "en", "s2"),
             (208, ("the and " * 20000).strip(), "en", "s3"), (None, "no id at all", "en", "s1"), (209, "one", "en", "s1"),
             (210, rows[7][1], rows[7][2], "s0"), (210, rows[7][1], rows[7][2], "s0")]
    return [(i, t, la, s, len(t or ""), "x", 7, "own") for i, t, la, s in rows]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
