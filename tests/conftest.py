from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelcart.session import build_session
from reelcart.sources.tables import SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.support import CLUSTER_LIKE_CONFIG, append_table_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = build_edge_case_tables()
    tables["photo_lines"] = [row[:3] for row in tables["frame_lines"]]
    for name in SCHEMAS:
        rows = tables.get(name, [])
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])
    append_table_file(
        data_dir, "model_files", pq.read_table(f"{sample_dir}/model_files.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_table_file(data_dir, name, [])
    append_table_file(
        data_dir, "model_files", pq.read_table(f"{sample_dir}/model_files.parquet")
    )
    return str(data_dir)


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        yield
