"""Session settings: UTC, the cluster profile and the shared folder."""

from tokoflow.session import CLUSTER_CONF, build_session, run_dir, shared_dir


def test_cluster_profile_and_utc(spark):
    runtime = [k for k in CLUSTER_CONF if k.startswith("spark.sql.")]
    saved = {k: spark.conf.get(k, None) for k in runtime}
    try:
        session = build_session(cluster=True)
        assert session.conf.get("spark.sql.session.timeZone") == "UTC"
        for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.autoBroadcastJoinThreshold"):
            assert session.conf.get(key) == CLUSTER_CONF[key]
    finally:
        # The shared test session goes back to its own settings.
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert spark.conf.get("spark.sql.shuffle.partitions") == saved["spark.sql.shuffle.partitions"]


def test_run_folders_are_fresh_and_below_the_shared_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/tokoflow/job/")
