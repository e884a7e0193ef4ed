"""Helpers for creating and configuring a SparkSession and running actions on it."""

from __future__ import annotations

import io
import os
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from riskloom import storage

T = TypeVar("T")

# These settings only reduce runtime and storage use; the jobs are correct under Spark's defaults.
RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which codegen for wide feature rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets avoid the TCP delayed ACK that stalls each of the thousands of short training tasks.
# Socket paths must be short, which can only be guaranteed in local mode.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_conf_override_lock = threading.RLock()
_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local" and os.name == "posix":
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it started with."""
    with _conf_override_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{storage.new_scratch_dir(spark)}.zip"
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, path))
        _shipped_contexts.add(sc)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
