"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from climatally.session import get_session, temporary_settings
from climatally.workspace import shared_folder
from tests.awkward import write_edge_case_tables
from tests.building import (
    make_capital_payment,
    make_core_contribution,
    make_entry,
    make_investment,
    source,
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset of 20,000 realistic ledger rows and the related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with many nulls, duplicates, ties and unusual strings."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), size=1500, seed=1)


@pytest.fixture(scope="session")
def sparse(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with so few rows that entire years, labels and channels are missing."""
    return write_edge_case_tables(tmp_path_factory.mktemp("sparse"), size=25, seed=2)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every input table with zero rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0, seed=3)


@pytest.fixture(scope="session")
def worked(spark: SparkSession) -> dict[str, DataFrame]:
    """Build a worked example of three years with a gap; the last has investments but no capital."""
    ledger = [
        make_entry(50.0, (2, 0), year=2014),
        make_entry(100.0, (1, 1), year=2015),
        make_entry(30.0, (0, 2), year=2015),
        make_entry(-10.0, (2, 0), year=2017),
        make_entry(999.0, (2, 2), year=2015, type_of_agreement="Rammeavtale"),
        make_entry(999.0, (2, 2), year=2013),
        make_investment(100.0, (0, 1), year=2014),
        make_investment(60.0, (0, 2), year=2015),
        make_investment(240.0, year=2015),
        make_investment(20.0, (0, 2), year=2017),
        make_investment(80.0, year=2017),
        make_investment(-70.0, (0, 2), year=2017),
        make_capital_payment(500.0, year=2014),
        make_capital_payment(800.0, year=2015),
        make_core_contribution(11.0, year=2014),
        make_core_contribution(9.0, year=2015),
        make_core_contribution(5.0, year=2015, disbursed_nok=None),
        make_core_contribution(12.0, year=2017),
    ]
    shares = [
        {"agreement_partner": "Bank", "year": y, "share": 0.5}
        for y in range(2014, 2018)
    ]
    return source(
        spark,
        aid_ledger=ledger,
        report_ledger=[make_entry(1000.0, year=2015), make_entry(160.0, year=2017)],
        capital_agreements=[{"agreement_number": "CAP-1"}],
        imputed_shares=shares,
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def own_shared_folder(
    tmp_path: Path, monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> Path:
    """Redirect scratch tables to an isolated directory for this test."""
    shared_folder(spark)
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr("climatally.workspace.shared_folder", lambda _: str(shared_dir))
    return shared_dir


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session setting for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_settings(spark, {key: value})
        )


@pytest.fixture
def nothing_fits(
    setting: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Disable broadcast joins to simulate data too large to broadcast."""
    monkeypatch.setattr("climatally.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
