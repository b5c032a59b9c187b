from __future__ import annotations

import os
from pathlib import Path

import pytest

from deskmill.operators.skew import HOT_KEY_SETTING
from deskmill.runtime import scratch_scope
from deskmill.session import build_session
from deskmill.sources.table import VersionedTable
from tests.builders import SimulatedCrash, LakeFixture


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def site(spark, tmp_path, sample_dir) -> LakeFixture:
    return LakeFixture(spark, tmp_path, sample_dir)


@pytest.fixture
def split_small_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_SETTING, "3")
    yield
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Count the scans of a directory across the query plans of a test's writes and collects."""
    dataframe_cls = type(spark.range(0))
    scanned_files = []

    def track_scans(action):
        def wrapper(df):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_files.append(list(leaf.relation().inputFiles()))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(track_scans(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "collect", track_scans(dataframe_cls.collect))
    return lambda folder: sum(
        any(f"/{folder}/" in file for file in files) for files in scanned_files
    )


@pytest.fixture
def stop_before(monkeypatch):
    """Simulate a single crash after a table's files are written but before they are committed."""
    original_publish = VersionedTable._publish

    def inject_failure(path_suffix: str, skip: int = 0) -> None:
        remaining_skips = [skip]

        def failing_publish(table, base, schema, kept, new_folders=(), *args, **kwargs):
            if table.path.endswith(path_suffix) and (new_folders or kept):
                remaining_skips[0] -= 1
                if remaining_skips[0] == -1:
                    raise SimulatedCrash(path_suffix)
            return original_publish(
                table, base, schema, kept, new_folders, *args, **kwargs
            )

        monkeypatch.setattr(VersionedTable, "_publish", failing_publish)

    return inject_failure
