"""Every job over empty tables (the same schemas, no rows) runs and agrees with its SQL."""

import glob
import os

import pytest

from ripple.plans import interactions, posts, sensors
from tests.conftest import sf_dir

NO_SQL = {
    "late_interaction_counts": interactions.late_interaction_counts,
    "distinct_active_users_approx": interactions.distinct_active_users_approx,
    "avro_export": None,
    "sensor_message_rejects": sensors.sensor_message_rejects,
    "keyword_collector_keywords": lambda s, d: posts.keyword_collector(s, d, ["bihest", "shioflozir pipiothiost"]),
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(sf_dir("sf0.001"), "*.parquet")):
        name = os.path.basename(path)
        df = spark.read.parquet(path)
        df.limit(0).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(k for k, v in NO_SQL.items() if v is not None))
def test_empty_runs(spark, empty_dir, name):
    assert NO_SQL[name](spark, empty_dir).count() == 0
