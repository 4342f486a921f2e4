import pytest

from tests.llm import corpora


@pytest.fixture
def odd_docs(spark):
    return corpora.make_edge_case_docs(spark)


@pytest.fixture
def no_docs(spark):
    return corpora.make_edge_case_docs(spark).limit(0)


@pytest.fixture(scope="session")
def sample_docs(spark, small_data):
    return spark.read.parquet(f"{small_data}/documents.parquet").collect()


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups of rows span multiple batches."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield
    spark.conf.unset(config_key)
