import pytest


@pytest.fixture(scope="session")
def tokenizer():
    from grantloom.llm.queries import tokenizer_path

    return tokenizer_path()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, copies, and columns with clashing names."""
    long_text = " ".join(f"word{i % 977} and{i % 13}" for i in range(20_000))
    rows = [(1, "The quick brown fox jumps over the lazy dog by the river", "a"), (2, None, None), (3, "", "b"),
            (4, " \n\t ", "c"), (5, "one two", "d"), (6, "ONE two", "e"), (7, long_text, None),
            (8, "The quick brown fox jumps over the lazy dog by the river", "a"), (9, "é ü ß 漢字かな 😀 x", "f"),
            (10, "x" * 5000, "g")]
    return spark.createDataFrame([(i, t, e, 0, "k") for i, t, e in rows],
                                 "doc_id bigint, text string, id string, part int, text_key string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
