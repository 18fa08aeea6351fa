import pytest

#: Made-up prose for the tests, with common English words so that it reads like a language.
SENTENCE = "the cat of the house was in the garden and it saw that a bird is on the roof for the night "


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows that every operator has to take: nulls in all columns, empty, blank, very long and
    non-Latin texts, a repeated row, a repeated id, and columns named like operators' own."""
    rows = [
        (1, None, "en", "a", None, "x", 1), (2, "", "en", "a", 0, "x", 2), (3, " \n\t ", None, None, 4, None, 3),
        (4, SENTENCE * 5000, "en", "a", 1, "x", 4), (5, "日本語 текст é́ 🙂 İ", "fr", "b", 9, "y", 5),
        (6, SENTENCE * 8, "en", "a", 1, "x", 6), (6, SENTENCE * 8, "en", "a", 1, "x", 6), (7, SENTENCE * 8, "de", "a", 1, "x", 7),
        (8, "one two", "en", "a", 7, "x", 8), (8, "three", "en", "a", 7, "x", 8), (None, "no id here", "en", "a", 7, "x", 9),
        (9, "<|endoftext|> \x00\x1c it's", "en", "a", 7, "x", 9),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, component long"
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def tables(spark, odd_documents, workdir):
    """A folder with the odd documents and small tables beside them (all made up)."""
    odd_documents.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(6, 1, 0), (6, 1, 0), (8, 0, 1), (None, 1, None), (4, None, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, None), (2, ""), (None, "one two"), (3, SENTENCE), (3, SENTENCE)],
                          "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame(
        [(1, None, None), (2, "no scheme", ""), (3, "http://A.net", "x"), (4, "http://a.b.net/en/x?q#f", "x"),
         (5, "http://www.example.net/en/", "x"), (5, "http://www.example.net/en/", "x"), (None, "http://z.org/fr/1", "x\r\n\r\nWARC/1.1\r\n")],
        "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    return workdir


@pytest.fixture()
def empty_tables(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder
