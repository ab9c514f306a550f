"""Where jobs write: the folder the session names in spark.checkpoint.dir."""

import os

from gaugeline.session import run_dir, work_root


def test_work_root_follows_the_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(os.path.join(configured, "gaugeline", "job"))


def test_spread_only_when_too_few_splits(spark):
    from gaugeline.sources.tables import spread_over_slots

    slots = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    spread = spread_over_slots(few)
    assert spread.rdd.getNumPartitions() == slots
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(100).repartition(slots + 3)
    assert spread_over_slots(many) is many
