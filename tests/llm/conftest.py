import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(tiny_market_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "embeddings",
        "conversations",
    ):
        pq.write_table(
            pq.read_schema(f"{tiny_market_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
