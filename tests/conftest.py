import pytest

from riskloom.plans.features_sql import FEATURE_VALUES, STORED_INPUTS
from riskloom.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import get_data_dir, open_duckdb_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Path to a copy of the smallest dataset, with edge-case rows appended to every table."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with open_duckdb_tables(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def feature_rows(duck):
    """Expected features from the reference SQL, as ``{dataset: {key: {feature: value}}}``."""
    feature_values = duck.sql(f"""WITH {STORED_INPUTS}, {FEATURE_VALUES}
        SELECT dataset, application_number, feature, text_value, number_value
        FROM cells ORDER BY section, place""")
    rows = {"train": {}, "test": {}}
    for dataset, key, feature, text_value, number_value in feature_values.fetchall():
        rows[dataset].setdefault(key, {})[feature] = (
            number_value if text_value is None else text_value
        )
    return rows
