import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty, very long, equal and nearly equal texts, and clashing column names."""
    story = " ".join(f"word{i}" for i in range(120))
    passage = "A passage that several documents share, word for word. " * 12
    texts = [
        None, "", "  \n\t", "one", "one", "ONE", story, story, story.replace("word7 ", "other "), story.upper(),
        passage + "first end", "another start " + passage, "The " * 60_000, "é ü ß 漢字 \x00 🙂 mit license",
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nMIT license",
        "Apache\nlicense " + " ".join(f"bench{i}" for i in range(11)), "#*$%&|<> " * 80, "same line\nsame line\n\nsame line",
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
