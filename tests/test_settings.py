"""Large-cluster settings can be applied to a running session."""

from __future__ import annotations

from hashpulse import settings


def test_runtime_settings_apply_to_a_running_session(spark):
    before = {key: spark.conf.get(key, None) for key in settings.LARGE_CLUSTER}
    try:
        settings.apply(spark)
        assert all(spark.conf.get(k) == v for k, v in settings.LARGE_CLUSTER.items())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_builder_carries_startup_and_runtime_settings():
    builder = settings.builder("probe")
    assert isinstance(builder, type(settings.builder()))
    assert set(settings.STARTUP).isdisjoint(settings.LARGE_CLUSTER)
