import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, shard int"


@pytest.fixture(scope="session")
def table(spark):
    """Makes documents from (id, text) pairs, with extra columns whose names operators also use."""

    def make(rows):
        full = [(i, text, None if i == 3 else "en", "hot" if (i or 0) % 3 else None, "x", 9) for i, text in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


def prose(seed: int, n_words: int) -> str:
    """Repeatable invented words."""
    state, words = seed * 7919 + 1, []
    for _ in range(n_words):
        state = (state * 1103515245 + 12345) % 2**31
        words.append("".join("bcdfglmnprst"[state >> s & 7] + "aeiou"[(state >> s + 3) % 5] for s in (4, 9, 14)))
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, exact and near copies, repeated rows and shared passages."""
    base, passage = prose(1, 200), prose(2, 120)
    near = base.split()
    near[50] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "a b"), (8, "A  b"),
        (9, prose(3, 60) + " " + passage + " " + prose(4, 60)), (10, prose(5, 80) + " " + passage), (11, "ab" * 3000),
        (12, "Ünïcödé 日本語 😀 " * 40), (13, prose(6, 30_000)), (14, "the the the the the the the"), (15, "<|endoftext|> x"),
    ]
