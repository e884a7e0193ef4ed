"""Tests for the command-line interface of the corpus jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from riskloom.llm.__main__ import main


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("window_conversations", "conversations", "conv_id"),
        ("sketch_documents", "documents", "doc_id"),
    ],
)
def test_job_covers_all_input_keys_and_refuses_to_overwrite_output(
    spark, tiny_dir, folder, job, table, key
):
    arguments = [job, "--data", tiny_dir, "--output", f"{folder}/result"]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    output_keys, input_keys = (
        pq.read_table(path)[key]
        for path in (f"{folder}/result", f"{tiny_dir}/{table}.parquet")
    )
    assert set(output_keys.to_pylist()) == set(input_keys.to_pylist())
