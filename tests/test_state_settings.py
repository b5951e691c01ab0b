"""Tests for the state store settings used by streaming jobs."""

from types import SimpleNamespace

import pytest

from bandwatch.streaming.state import get_fleet_state_settings, get_keyed_state_settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession with four cores and a default of 200 shuffle partitions."""
    return SimpleNamespace(
        conf=SimpleNamespace(
            get=lambda name, default="200": settings.get(name, default)
        ),
        sparkContext=SimpleNamespace(master=master, defaultParallelism=4),
    )


@pytest.mark.parametrize(
    "master, settings, keyed, fleet",
    [
        ("local[4]", {}, "4", "2"),
        ("local[4]", {SHUFFLE_PARTITIONS_KEY: "1"}, "1", "1"),
        ("yarn", {}, "200", "14"),
        ("yarn", {SHUFFLE_PARTITIONS_KEY: "10000"}, "10000", "100"),
    ],
)
def test_state_partition_count_is_derived_from_session_config(
    master, settings, keyed, fleet
):
    assert (
        get_keyed_state_settings(make_fake_session(master, settings))[
            SHUFFLE_PARTITIONS_KEY
        ]
        == keyed
    )
    assert (
        get_fleet_state_settings(make_fake_session(master, settings))[
            SHUFFLE_PARTITIONS_KEY
        ]
        == fleet
    )


def test_keyed_state_uses_rocksdb_unless_provider_is_configured():
    assert (
        "RocksDB"
        in get_keyed_state_settings(make_fake_session("yarn", {}))[STATE_PROVIDER_KEY]
    )
    assert list(
        get_keyed_state_settings(
            make_fake_session("yarn", {STATE_PROVIDER_KEY: "org.example.Store"})
        )
    ) == [SHUFFLE_PARTITIONS_KEY]
