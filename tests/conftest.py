import os
from threading import Lock

import pytest

from maltlens.plans.latent.model import LatentModel
from maltlens.plans.text.corpus import Corpus
from maltlens.session import get_or_create_session
from maltlens.settings import PRODUCTION_SETTINGS
from tests.support import awkward
from tests.support.plain_model import ReferenceModel, ReferenceTokenizer
from tests.support.tables import Dataset, write_tables

TEST_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    # Use a non-UTC time zone to catch jobs that mix up TIMESTAMP and TIMESTAMP_NTZ.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.log.level": "ERROR",
}
# The tests run thousands of tiny jobs, so reduce per-job compilation and checksum file overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    session = get_or_create_session(
        "maltlens-tests", TEST_SPARK_CONF | FAST_STARTUP_CONF | checkpoint_conf
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session with auto-broadcast joins disabled, so jobs use the plans meant for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """The generated sample tables."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def handmade(spark_without_broadcasts, tmp_path_factory):
    """Small tables of edge cases, queried with auto-broadcast joins disabled."""
    data_dir = write_tables(tmp_path_factory.mktemp("handmade"), **awkward.TABLES)
    return Dataset(spark_without_broadcasts, data_dir)


@pytest.fixture(scope="session", params=["sample", "handmade"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def plain_model(dataset):
    return ReferenceModel(dataset.rows("beer_reviews"), ReferenceTokenizer(dataset))


@pytest.fixture(scope="module")
def selected(request):
    """A function that returns a parameter's distinct values across the module's selected tests."""

    def get_param_values(param_name):
        tests = [
            item for item in request.session.items if item.module is request.module
        ]
        cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
        return list(
            dict.fromkeys(case[param_name] for case in cases if param_name in case)
        )

    return get_param_values


def _memoize_fit(fit, lazy_attr):
    cache, lock = {}, Lock()

    def cached_fit(tables, settings=PRODUCTION_SETTINGS):
        key = (tables.folder, settings)
        with lock:
            if key not in cache:
                cache[key] = fit(tables, settings)
                getattr(cache[key], lazy_attr)
        return cache[key]

    return cached_fit


@pytest.fixture(scope="session", autouse=True)
def shared_fits():
    """Cache the fitted corpus and model per data directory so that queries don't refit them."""
    with pytest.MonkeyPatch.context() as patch:
        for cls, lazy_attr in ((Corpus, "matrix"), (LatentModel, "beer_vectors")):
            patch.setattr(cls, "from_tables", _memoize_fit(cls.from_tables, lazy_attr))
        yield
