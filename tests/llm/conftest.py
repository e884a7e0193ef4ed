"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from riskloom.operators.frames import create_small_df


@pytest.fixture(scope="session")
def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def frame(spark):
    return lambda rows, schema="doc_id long, text string": create_small_df(
        spark, rows, schema
    )
