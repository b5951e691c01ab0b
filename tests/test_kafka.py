"""Tests for options and records passed to Spark's Kafka connector. Broker and credentials are fake."""

import re

import pytest
from pyspark import cloudpickle

from bandwatch.operators.wire import decode_alerts
from bandwatch.schemas import READINGS_SCHEMA
from bandwatch.sources.kafka import KafkaBroker
from bandwatch.streaming.alerting import AlertService
from bandwatch.streaming.feeds import publish_readings
from bandwatch.streaming.runner import process_all_available
from bandwatch.topics import Subscription
from tests import fake_connector
from tests.building import at, collect_multiset, make_df

ENVIRONMENT = {
    "KAFKA_BOOTSTRAP_SERVERS": "broker.example:9092",
    "KAFKA_USERNAME": "someone",
    "KAFKA_PASSWORD": 'made"up\\',
}


def test_connection_options_apply_defaults_and_escape_password():
    assert KafkaBroker.from_environment(ENVIRONMENT).connection_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
        r'required username="someone" password="made\"up\\";',
    }


def test_login_module_matches_sasl_mechanism():
    scram_env = {
        "KAFKA_SECURITY_PROTOCOL": "SASL_SSL",
        "KAFKA_SASL_MECHANISM": "SCRAM-SHA-512",
    }
    options = KafkaBroker.from_environment(ENVIRONMENT | scram_env).connection_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert "ScramLoginModule" in options["kafka.sasl.jaas.config"]
    with pytest.raises(ValueError, match="mechanism"):
        KafkaBroker.from_environment(ENVIRONMENT | {"KAFKA_SASL_MECHANISM": "GSSAPI"})


@pytest.mark.parametrize("name", ENVIRONMENT)
def test_missing_or_empty_setting_is_rejected(name):
    incomplete_env = {key: value for key, value in ENVIRONMENT.items() if key != name}
    for env in (incomplete_env, incomplete_env | {name: ""}):
        with pytest.raises(ValueError, match="missing broker settings"):
            KafkaBroker.from_environment(env)


def test_repr_omits_password():
    assert "made" not in repr(KafkaBroker.from_environment(ENVIRONMENT))


def test_single_site_subscribes_by_topic_name_from_earliest_offset():
    broker = KafkaBroker.from_environment(ENVIRONMENT)
    options = broker.source_options(Subscription.to_alerts("lab"))
    assert (
        options["subscribe"]
        == "lab_output_alerts,lab_temperature_alerts,lab_humidity_alerts"
    )
    assert options["startingOffsets"] == "earliest"


def test_all_sites_subscription_uses_topic_pattern():
    read_options = {"startingOffsets": "latest"}
    broker = KafkaBroker("broker.example:9092", "u", "p", read_options=read_options)
    options = broker.source_options(Subscription.to_alerts())
    assert options["startingOffsets"] == "latest"
    assert re.fullmatch(options["subscribePattern"], "a_b_humidity_alerts")
    assert not re.fullmatch(options["subscribePattern"], "a_alerts")


class FakeBroker(KafkaBroker):
    connector = fake_connector.FakeConnector.name()


def test_readings_and_alerts_round_trip_through_connector(spark, tmp_path):
    cloudpickle.register_pickle_by_value(fake_connector)
    spark.dataSource.register(fake_connector.FakeConnector)
    (tmp_path / "broker").mkdir()
    (tmp_path / "rules.csv").write_text("header\n1,-999,-999,0,30,7,cold\n")
    broker = FakeBroker(str(tmp_path / "broker"), "u", "p")

    readings_df = make_df(
        spark, [(1, 5, 50, at(5)), (1, 9, 50, at(45))], READINGS_SCHEMA
    )
    publish_readings(readings_df, broker, "lab")
    paths = str(tmp_path / "rules.csv"), str(tmp_path / "checkpoint")
    query = AlertService("lab").start(spark, broker, broker, *paths)
    try:
        process_all_available(query)
    finally:
        query.stop()

    alerts_df = decode_alerts(broker.read(spark, Subscription.to_alerts("lab")))
    assert collect_multiset(
        alerts_df, "route", "alert_key", "win_start", "avg_temp"
    ) == {
        ("output", None, at(-30), 5.0): 1,
        ("temperature", None, at(-30), 5.0): 1,
    }
