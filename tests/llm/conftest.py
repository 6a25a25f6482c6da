import pytest

#: Texts with the odd cases that every operation must take: none, blank, long, repeated, other scripts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "the cat sat on the mat and the dog lay by the door as it was told to do by him",
    "the cat sat on the mat and the dog lay by the door as it was told to do by him",
    "日本語のテキスト 😀 é\u0000  x",
    "A line of text that comes again and again here\n" * 40,
    "Il était une fois " * 3000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs in every column, repeated rows and columns of unlucky names."""
    rows = [(i, t, "s%d" % (i % 3) if i % 4 else None, i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None)]
    columns = "doc_id long, text string, source string, n_chars long, id string"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def some_docs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
