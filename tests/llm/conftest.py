import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def texts(spark):
    """Rows made up for the tests: nulls, blanks, copies, near copies, repeated ids and a clashing extra column."""
    base = [f"w{i * 7 % 101}x{i % 13}" for i in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    passage = base[20:75]
    rows = [(1, " ".join(base)), (2, "\n".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (7, "two words"),
            (8, "Two  WORDS"), (9, " ".join(f"a{i}" for i in range(30)) + " " + " ".join(passage)), (9, "two words"),
            (None, " ".join(base)), (10, "é ü ß one two three four five six seven eight nine ten eleven twelve"),
            (11, "same " * 400)]
    return spark.createDataFrame([(i, t, "mine", 1, "s") for i, t in rows],
                                 "doc_id long, text string, home string, node int, source string")
