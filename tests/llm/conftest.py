"""Documents with odd rows: nulls, empty and very long texts, repeated rows, clashing column names."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, quality string, mix string, id long"


def prose(number: int) -> str:
    """Invented words, different for each number."""
    return " ".join(f"{a}{b}" for a in ("the", "of", f"wo{number}r", "and", f"x{number * 7}y") for b in ("", "ton", "la", "re", "mi"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(n, prose(n), "en" if n % 2 else "de", f"s{n % 3}", 1) for n in range(40)]
    rows += [(3, prose(3), "en", "s0", 1)] * 2 + [(100, prose(3), "en", "s1", 1), (101, prose(3).upper(), None, None, None)]
    rows += [(None, None, None, None, None), (200, None, "en", "s0", 0), (201, "", "en", None, 0), (202, " \n\t ", None, "s1", 4)]
    rows += [(203, "x" * 100_000, "en", "s1", 1), (204, "ab cd " * 30_000, "en", "s2", 1), (205, "·%$ 123 　\U0001f642", "en", "s2", 1)]
    return spark.createDataFrame([(*r, "r", "q", "m", 7) for r in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
