import os
import tempfile

import pytest

from changeyard.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(app="corpus-tests", cores=4, shuffle_partitions=4,
                         checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="session")
def ranks(spark):
    from changeyard.llm.jobs import ranks
    return ranks(spark, os.environ["TOKENIZER_DIR"])


# Texts made up for the tests: nulls, blanks, repeats, case, near copies and one very long word.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "  \t ", "one", "ONE", "one two", "One Two", BASE, BASE.upper(), BASE + " more", BASE + " more and more",
         BASE.replace("word30", "changed"), " ".join(f"other{i}" for i in range(60)), "x" * 3000, "é　 \n ü",
         BASE + " " + " ".join(f"tail{i}" for i in range(30))]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows, some repeated, one without id, and extra columns that operators add too."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 2}", "extra", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[3], rows[7], (None, BASE, "en", "s1", "extra", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, slot int")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
