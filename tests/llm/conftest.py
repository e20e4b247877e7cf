import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (text, lang) pairs."""

    def build(texts, more: str = ""):
        pairs = [each if isinstance(each, tuple) else (each, "en") for each in texts]
        rows = [(number, text, lang, "made", len(text or "")) for number, (text, lang) in enumerate(pairs)]
        table = spark.createDataFrame(rows, DOCUMENT)
        return table.selectExpr("*", *filter(None, [more]))

    return build


@pytest.fixture
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture
def odd_documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture
def empty(documents):
    return documents([]).limit(0)
