import pytest

#: Made up: null, empty, blank, short, repeated, accented and very long texts, and clashing extra columns.
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(60_000))
TEXTS = [None, "", "   \n\t ", "1234 !!", "Hello", "hello world again", "a b c d e f g", "a b c d e f g", "été à Nice, l'hôtel", LONG,
         LONG, "same " * 300, "\u2003wide\u2003space", "tab\tand\nnew  lines\r\n", "İstanbul ΣΑΣ ﬁne e\u0301a", "日本語 テスト 漢字", "x" * 5000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, ["en", "fr", None][i % 3], "s", i, 1.5, "p") for i, text in enumerate(TEXTS)]
    rows += [(None, "a b c d e f g", None, None, None, None, None), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, print string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
