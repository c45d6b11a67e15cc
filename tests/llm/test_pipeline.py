"""The corpus pipeline as a whole, on made-up documents."""

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(tmp_path, spark):
    """A function that writes the tables the pipeline reads."""

    def write(docs: list[tuple], labels: list[tuple]) -> str:
        spark.createDataFrame(docs, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
