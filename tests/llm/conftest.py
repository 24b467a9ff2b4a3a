"""Small made-up documents, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

WORDS = "river stone garden market window travel letter summer planet bridge forest silver morning engine castle".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int) -> str:
    """Made-up text in lines of ten words."""
    chosen = [draw.choice(WORDS) + draw.choice(("", "s", "ed", "ing")) for _ in range(words)]
    return "\n".join(" ".join(chosen[k : k + 10]) for k in range(0, words, 10))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in any column, empty, blank and very long texts, copies and repeated rows.

    The extra columns have names that operators could use for their own.
    """
    draw = random.Random(1)
    rows = [(k, prose(draw, draw.randint(1, 200)), "en", f"site{k % 5}", 0) for k in range(60)]
    rows += [(100 + k, rows[7][1], "en", "site1", 0) for k in range(30)]  # copies
    rows += [
        (200, None, None, None, None),
        (201, "", "en", "site1", 0),
        (202, " \t\n ", "de", None, 3),
        (203, prose(draw, 30_000), "en", "site2", None),
        (204, "a", "en", "site2", 1),
        (205, "é ß 漢字 \U0001f600 Σ İ <|endoftext|>   x", "en", "site2", 1),
        (None, prose(draw, 80), "en", "site2", 1),
        (None, None, None, None, None),
        rows[3],
        rows[3],
        (4, "another text under an id that is in use", "en", "site3", 39),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    names = ("row", "id", "text_hash", "label", "features", "score", "size", "shard", "fingerprint", "key", "_text", "_id")
    return frame.withColumns({name: F.lit("own") for name in names})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def odd_labels(spark):
    """Labels for some of the documents; repeated, null and for unknown documents."""
    rows = [(k, k % 2, int(k % 4 == 0)) for k in range(0, 60, 2)] + [(4, 1, None), (None, 1, 1), (999, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
