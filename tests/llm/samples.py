"""Documents made up for the tests, with the odd cases that real tables hold."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, score double"


def documents(spark, texts, lang="en"):
    """One document per text, numbered from 0; extra columns have names that operators use themselves."""
    rows = [(i, t, lang, "s", len(t or ""), "r", "k", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, a null and a repeated id, repeated rows and a long text."""
    rows = [
        (1, None, "en", None, None, None, None, None),
        (2, "", None, "s", 0, "r", "k", 0.1),
        (3, "  \n\t ", "en", "s", 5, "r", "k", 0.1),
        (4, "the cat sat on the mat " * 4, "en", "s", 92, "r", "k", 0.1),
        (4, "the cat sat on the mat " * 4, "en", "s", 92, "r", "k", 0.1),
        (5, "the cat  sat on the mat " * 4, None, "s", 96, "r", "k", 0.1),
        (5, "another text under the same number", "en", "s", 34, "r", "k", 0.1),
        (None, "a text without a number", "en", "s", 23, "r", "k", 0.1),
        (6, "word " * 60_000, "en", "s", 300_000, "r", "k", 0.1),
        (7, "1234 !? 5678", "en", "s", 12, "r", "k", 0.1),
    ]
    return spark.createDataFrame(rows, SCHEMA)
