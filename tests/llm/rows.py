"""Small document tables made up for the tests, with the odd rows that every operator must take."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a.example", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a repeated row, a repeated id, and one very long text."""
    long_text = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [
        (1, "one two three four five six seven", "en", "a.example", 33),
        (1, "one two three four five six seven", "en", "a.example", 33),
        (1, "the same id with another text", "en", "b.example", 29),
        (2, None, None, None, None),
        (None, "a text without an id", "en", None, 20),
        (3, "", "en", "a.example", 0),
        (4, " \n\t ", "en", "b.example", 4),
        (5, long_text, "en", "a.example", len(long_text)),
    ]
    return spark.createDataFrame(rows, SCHEMA)
