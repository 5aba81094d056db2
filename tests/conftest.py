import pytest
from pyspark.sql import SparkSession

from shelfpulse.jobs.training import train_model
from shelfpulse.operators.skew import MIN_SLICE_ROWS_SETTING
from shelfpulse.plans.shop import path
from shelfpulse.schemas import SHOP_TABLES
from shelfpulse.sizing import MAX_BROADCAST_KEYS_SETTING
from tests.odd_shop import EdgeCaseShopGenerator
from tests.support import add_parquet_file, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def run_store(spark, tmp_path_factory):
    """Return the path to a run store with one model trained on the sample shop dataset."""
    store_dir = str(tmp_path_factory.mktemp("run_store"))
    train_model(spark, path(data_dir("sf0.01"), "product_stats"), store_dir)
    return store_dir


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Return the path to a shop dataset with nulls, duplicates, ties and extreme values."""
    return EdgeCaseShopGenerator(seed=1).write(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """Return the path to a shop dataset with empty tables."""
    shop_dir = tmp_path_factory.mktemp("empty_shop")
    for table_name, schema in SHOP_TABLES.items():
        add_parquet_file(shop_dir / f"{table_name}.parquet", [], schema)
    return str(shop_dir)


@pytest.fixture
def configure(spark, request):
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(name: str, value: str) -> None:
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_conf


@pytest.fixture
def small_slices(configure):
    """Force small groups to be split into slices, as skewed groups are at scale."""
    configure(MIN_SLICE_ROWS_SETTING, "1")


@pytest.fixture
def no_broadcasts(configure):
    """Treat every table as too large to broadcast."""
    configure(MAX_BROADCAST_KEYS_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request):
    """Run a test with and without splitting groups into slices."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")
