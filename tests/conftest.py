import os
from pathlib import Path

import pytest

from tests.awkward_tables import WRITERS
from tests.support import connect_duckdb
from visitcast.core.session import build_session
from visitcast.schemas import HIT_EXPORT, SESSION_EXPORT
from visitcast.sources.tables import Tables

# Datasets for end-to-end query tests: directories under TEST_DATA_DIR, or the generated "awkward" and "empty" copies.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, data_root, tmp_path_factory):
    if request.param not in WRITERS:
        return str(data_root / request.param)
    output_dir = tmp_path_factory.mktemp(request.param)
    WRITERS[request.param](data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def small_data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def live_release(spark, small_data_dir):
    return Tables(spark, small_data_dir).release()


@pytest.fixture
def raw_exports(tmp_path):
    """Synthetic CSV exports with a corrected session, one without hits, one without an ID, and an orphan hit."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    sessions = [
        "a,1,2022-01-03,9:00:00,1",
        "b,2,2022-01-04",
        ",3",
        "a,1,2022-01-03,9:00:00,8,ads,cpc",
    ]
    hits = [
        "a,,,,,,/cars/kia/rio,,view",
        "a,,,,,,/,,sub_submit_success",
        "stray,,,,,,/,,view",
        'b,"cut',
    ]
    (raw_dir / "sessions.csv").write_text(
        "\n".join([",".join(SESSION_EXPORT), *sessions])
    )
    (raw_dir / "hits.csv").write_text("\n".join([",".join(HIT_EXPORT), *hits]))
    return raw_dir
