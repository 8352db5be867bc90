import pytest
from pyspark.sql import Row

# Texts made up for the tests: equal and near-equal ones, one that is very long,
# blank ones, and rows that repeat.
WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)
NEAR = " ".join([*WORDS[:-1], "other"])
TEXTS = [
    (1, "The cat sat on the mat.", "en", "a"),
    (2, "The cat sat on the mat.", "en", "b"),
    (3, None, None, None),
    (4, "", "en", ""),
    (5, BASE, "en", "a"),
    (6, NEAR, "en", "a"),
    (7, BASE.upper(), None, "a"),
    (8, "12 34 !?", "en", "c"),
    (9, "Ünïcode 😀 words ünd mehr", "de", "c"),
    (10, "Der Hund und die Katze sind im Haus. " * 3000, "de", "a"),
    (11, " \t\n ", "en", "a"),
    (12, "one", "en", "a"),
    (13, None, "en", "a"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Columns of the documents table, and others whose names the operators might use themselves."""
    own = {"row": "r", "id": 7, "hash": 1, "shard": "s", "count": None, "dropped": 2, "node": 5, "choice": 0, "size": 3}
    rows = [
        Row(doc_id=i, text=text, lang=lang, source=source, n_chars=len(text or ""), **own)
        for i, text, lang, source in TEXTS
    ]
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, row string, id int, hash int,"
        " shard string, count int, dropped int, node int, choice int, size int"
    )
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
