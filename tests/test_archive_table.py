"""The interaction archive grows by day, and rows without a time are kept apart."""

from ripple.plans.interactions import archive_interactions


def test_second_write_adds_a_day_and_keeps_the_first(spark, tmp_path):
    schema = "user_a string, user_b string, ts string, interaction string"
    first = spark.createDataFrame([("1", "2", "2012-07-01 10:00:00", "MT"), ("1", "3", "soon", "RT")], schema)
    second = spark.createDataFrame([("4", "1", "2012-07-02 10:00:00", "RE"), ("1", "2", "2012-07-01 11:00:00", "MT"),
                                    ("5", "6", None, "MT")], schema)
    archive_interactions(first, "grown_archive", str(tmp_path / "a"))
    found = archive_interactions(second, "grown_archive", str(tmp_path / "a"))
    assert sorted((str(r.event_date), r.user_a, r.interaction) for r in found.collect()) == [
        ("2012-07-01", "1", "MT"), ("2012-07-01", "1", "MT"), ("2012-07-02", "4", "RE")]
    kept = spark.read.parquet(str(tmp_path / "a" / "quarantine"))
    assert sorted((r.user_a, r.ts) for r in kept.collect()) == [("1", "soon"), ("5", None)]
    spark.sql("DROP TABLE grown_archive")
