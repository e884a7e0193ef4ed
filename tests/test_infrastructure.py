"""Tests for shared storage, bounded collection and job discovery."""

import inspect
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from riskloom import storage
from riskloom.cli import find_jobs, main
from riskloom.functions.constants import lookup_position
from riskloom.operators.frames import collect_bounded, create_small_df
from riskloom.sources.tables import read_table
from tests.support import collect_sorted


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_scratch_dir(configured_session).startswith(
        "hdfs:///shared/riskloom-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_dir(mock_cluster_session({}))


def test_output_dir_is_outside_temporary_scratch_dir():
    conf = {
        "spark.checkpoint.dir": "hdfs:///shared",
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    assert storage.resolve_output_dir(mock_cluster_session(conf)).startswith(
        "hdfs:///warehouse/"
    )
    conf[storage.OUTPUT_ROOT_SETTING] = "hdfs:///results/"
    assert storage.resolve_output_dir(mock_cluster_session(conf)).startswith(
        "hdfs:///results/riskloom-"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "three")) == 3
    with pytest.raises(ValueError, match="four has more than 3 rows"):
        collect_bounded(spark.range(4), 3, "four")


def test_lookup_position_matches_exact_names_only(spark):
    positions = {
        name: i
        for i, name in enumerate(["", "a", "A", "é'\"\\`${x}", *map(str, range(300))])
    }
    names_df = create_small_df(
        spark, [(name,) for name in (*positions, "a ", None)], "name string"
    )
    actual = dict(
        collect_sorted(names_df.select("name", lookup_position(col("name"), positions)))
    )
    assert actual == positions | {"a ": None, None: None}


def test_cli_lists_all_jobs_and_runs_job_by_name(spark, tiny_dir, folder, capsys):
    for job in find_jobs().values():
        inspect.signature(job).bind("spark", "data_dir")
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
    main(["run", "class_weights", f"--data={tiny_dir}", f"--output={folder}"])
    assert read_table(spark, folder, "class_weights").columns == [
        "sk_id_curr",
        "target",
        "weight",
    ]
