from __future__ import annotations

import pytest

from coinassay.operators import skew
from coinassay.session import CHECKPOINT_DIR_SETTING, build_session
from coinassay.storage.lake import Lake
from tests.awkward_data import generate_edge_case_tables
from tests.support import sample_data_dir, write_inputs

# Disable the C2 JIT compiler: the suite's thousands of tiny jobs run faster without it.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session that is deliberately not in UTC, since results must not depend on the time zone."""
    session = build_session(
        "local[8]",
        {
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def _force_large_table_strategies(patch: pytest.MonkeyPatch) -> None:
    patch.setattr(skew, "ROWS_PER_PIECE", 3)
    patch.setattr(skew, "MAX_HOT_KEYS", 200)
    patch.setattr(skew, "BROADCAST_ROWS", 0)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths on small inputs: salting, slicing and no size-based broadcast."""
    _force_large_table_strategies(monkeypatch)


@pytest.fixture(params=["small", "large"])
def at_any_size(request, monkeypatch):
    """Run a test twice: with the default thresholds, and with the large-table code paths forced."""
    if request.param == "large":
        _force_large_table_strategies(monkeypatch)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_data(request, spark, tmp_path_factory):
    """Provide a data directory of realistic sample data, edge cases (ties and boundary values) or empty tables."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "sample":
            yield sample_data_dir("sf0.01")
        elif request.param == "awkward":
            _force_large_table_strategies(patch)
            yield write_inputs(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )
        else:
            yield write_inputs(tmp_path_factory.mktemp("empty"))
