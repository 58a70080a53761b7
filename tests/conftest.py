from __future__ import annotations

from contextlib import contextmanager

import pytest

from stockroute import Erp
from tests.messy import generate_messy_tables
from tests.support import create_local_session, write_extract


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def erp_with(spark, tmp_path_factory):
    """Return a factory that builds an ``Erp`` extract from the given rows for each table."""
    return lambda **tables: Erp.from_parquet(
        spark, write_extract(tmp_path_factory.mktemp("extract"), **tables)
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def nothing(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("nothing"), agent_recruitment=[], delivery_region=[]
    )


@pytest.fixture(scope="session")
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def many_tasks(with_settings):
    """Disable adaptive partition coalescing so that even small datasets span multiple tasks."""
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
