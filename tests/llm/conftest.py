"""A small made-up documents table with everything that data can have wrong:
missing ids and texts, empty and very long texts, rows given twice, ties, and
further columns named like the ones the operators work with."""

import pytest

PASSAGE = " ".join(f"shared{i}" for i in range(30))
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
ROWS = [
    (1, "One two three four five six seven eight nine ten eleven."),
    (2, f"Some start here. {PASSAGE} and an end"),
    (3, f"Another start\n{PASSAGE}\nanother end"),
    (4, None), (5, ""), (6, " \t\n "),
    (7, LONG), (8, LONG + " tail"),
    (9, "Ça et là — 中文 naïve 👍🏽 <|endoftext|> don't"),
    (9, "the same id with another text"),
    (10, "given twice word word"), (10, "given twice word word"),
    (None, "no id at all"), (None, None),
]
CLASHING = ("text_hash long, document string, spans string, n long, part int, size string, key string, "
            "mask long, score string, failures string, length string, start int, fingerprint string, n_chars long")


@pytest.fixture(scope="session")
def odd(spark):
    extra = (0, "d", "s", 1, 2, "z", "k", 3, "s", "f", "l", 4, "p", 5)
    return spark.createDataFrame([(*row, *extra) for row in ROWS], f"doc_id long, text string, {CLASHING}")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
