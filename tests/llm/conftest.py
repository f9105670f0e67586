import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, make_labelled_rows

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "ids",
    "score",
    "kept",
    "n_words",
    "n_dropped",
    "label",
    "row",
    "tokens",
    "line",
    "shingles",
    "queue",
    "part",
    "start",
    "count",
    "odd.name",
)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text, source) rows or plain texts (with IDs from 0)."""

    def create_df(rows):
        full_rows = [
            row if isinstance(row, tuple) else (doc_id, row, "a")
            for doc_id, row in enumerate(rows)
        ]
        return (
            spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(2).checkpoint()
        )

    return create_df


@pytest.fixture(scope="session")
def odd_docs(documents):
    """Return null, empty, very large and duplicate documents, with extra columns that have conflicting names."""
    return documents(EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def no_docs(documents):
    return documents([])


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    """Write 500 labelled documents to a data directory and return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    df = spark.createDataFrame(
        make_labelled_rows(500), f"{DOCUMENT_SCHEMA}, quality int, toxic int"
    ).coalesce(2)
    df.drop("quality", "toxic").write.parquet(f"{data_dir}/documents.parquet")
    df.select("doc_id", "quality", "toxic").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)
