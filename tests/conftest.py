import os
from pathlib import Path

import pytest

from rollbook.config import default_config
from rollbook.jobs.flow import ingest_and_stage
from rollbook.queries.workspace import create_history_store
from rollbook.storage import tables
from rollbook.storage.store import Store
from tests.support.awkward import generate_edge_case_history
from tests.support.builders import build_valid_delivery, export_tables, inbox
from tests.support.mangled import generate_corrupted_inbox
from tests.support.sessions import local_session


@pytest.fixture(scope="session")
def spark():
    with local_session() as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """A directory of exported tables with a few dozen runs."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def config():
    return default_config()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A directory of synthetic tables with ties, blanks, broken references and corrupted files."""
    rows_by_table = {
        **generate_edge_case_history(seed=1),
        "inbox_files": generate_corrupted_inbox(seed=1),
    }
    return export_tables(tmp_path_factory.mktemp("awkward"), rows_by_table)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A directory of empty tables."""
    return export_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Parametrise a test over the sample, edge-case and empty table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def copy_staged_store(spark, config, tmp_path_factory):
    """A factory for stores where one office staged 10 students in run 1 and 20 others in run 2."""
    source_store = Store(spark, str(tmp_path_factory.mktemp("staged")))
    deliveries = {
        1: build_valid_delivery("North", 10),
        2: build_valid_delivery("Annex", 20),
    }
    ingest_and_stage(source_store, config, inbox(spark, deliveries))
    tables_to_export = [*tables.AUDIT_TABLES, *map(tables.staged, config.feeds)]
    rows_by_table = {
        table.name: source_store.read(table).toArrow().to_pylist()
        for table in tables_to_export
    }
    export_dir = export_tables(tmp_path_factory.mktemp("exported"), rows_by_table)
    return lambda: create_history_store(spark, export_dir)


@pytest.fixture
def staged_store(copy_staged_store) -> Store:
    return copy_staged_store()
