import pyarrow.parquet as pq
import pytest

from moatwatch.session import local_session
from moatwatch.streaming.feeds import read_file_stream
from tests import tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            # Use an unusual zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # The inputs are tiny, so code generation would take longer than execution.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            # Pushing VARIANT field extraction down into the scan requires code generation.
            "spark.sql.variant.pushVariantIntoScan": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture
def data(tmp_path_factory):
    """Return a function that writes a data directory from lists of rows keyed by table name."""
    return lambda **table_rows: tables.write_data_dir(
        tmp_path_factory.mktemp("data"), **table_rows
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new source file and runs a job on pending files."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def write_and_process(job, rows):
        filename = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(tables.as_table(job.reads, rows), source_dir / filename)
        return job.catch_up(read_file_stream(spark, job.reads, str(source_dir), 1))

    return write_and_process
