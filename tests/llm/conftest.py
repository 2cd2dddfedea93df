import pytest

from moatwatch.session import session_settings
from tests.llm.corpus import TextGenerator


@pytest.fixture
def writer():
    return TextGenerator(7)


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and broadcast joins so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
