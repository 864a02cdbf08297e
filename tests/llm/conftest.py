import pytest

from quaybook import session


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions; a few are enough to exercise the operators' many small stages."""
    with session.setting(spark, "spark.sql.shuffle.partitions", 3):
        yield


@pytest.fixture(scope="package")
def corpus_dir(request, samples) -> str:
    """Return a sample data directory with documents, labels, benchmark items and embeddings."""
    return request.config.getoption("--data-dir", None) or str(samples / "sf0.01")
