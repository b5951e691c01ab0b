"""Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.sources.micro_batch import MicroBatch
from bandwatch.topics import Subscription

# The environment variable for each broker setting.
ENV_VARS = {
    "servers": "KAFKA_BOOTSTRAP_SERVERS",
    "username": "KAFKA_USERNAME",
    "password": "KAFKA_PASSWORD",
    "security_protocol": "KAFKA_SECURITY_PROTOCOL",
    "sasl_mechanism": "KAFKA_SASL_MECHANISM",
}

# The JAAS login module for each username/password SASL mechanism.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

# Topics have few partitions, so split a backlog into tasks of this size to use the whole cluster.
RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka transport with SASL. `read_options` are source options, e.g. `maxOffsetsPerTrigger`."""

    connector: ClassVar[str] = "kafka"

    servers: str
    username: str
    password: str = field(repr=False)
    security_protocol: str = "SASL_PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    read_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing = [
            f"{name} ({ENV_VARS[name]})"
            for name in ("servers", "username", "password")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing broker settings: {', '.join(missing)}")
        if self.sasl_mechanism not in LOGIN_MODULES:
            raise ValueError(
                f"the SASL mechanism must be one of {', '.join(LOGIN_MODULES)}"
            )

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "KafkaBroker":
        """Build a broker from the variables in `ENV_VARS`. Empty values are treated as unset."""
        settings = {name: env[key] for name, key in ENV_VARS.items() if env.get(key)}
        return cls(**{"servers": "", "username": "", "password": ""} | settings)

    def connection_options(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.sasl.mechanism": self.sasl_mechanism,
            "kafka.sasl.jaas.config": f"{LOGIN_MODULES[self.sasl_mechanism]} required {credentials};",
        }

    def source_options(self, topics: Subscription) -> dict[str, str]:
        if topics.endings:
            subscribe_options = {"subscribePattern": topics.pattern}
        else:
            subscribe_options = {"subscribe": ",".join(topics.names)}
        defaults = {
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
        }
        return (
            self.connection_options()
            | subscribe_options
            | defaults
            | dict(self.read_options)
        )

    def read(self, spark: SparkSession, topics: Subscription) -> DataFrame:
        reader = spark.read.format(self.connector)
        return _from_kafka_messages(reader.load(**self.source_options(topics)))

    def stream(self, spark: SparkSession, topics: Subscription) -> DataFrame:
        reader = spark.readStream.format(self.connector)
        return _from_kafka_messages(reader.load(**self.source_options(topics)))

    def publish(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        writer = _to_kafka_messages(records).write.format(self.connector)
        writer.save(mode="append", **self.connection_options())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        writer = _to_kafka_messages(records).writeStream.format(self.connector)
        return writer.options(**self.connection_options())


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


def _from_kafka_messages(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "key AS record_key",
        "value AS record_value",
        "topic",
        "`partition` AS partition_no",
        "`offset` AS log_offset",
        "`timestamp` AS arrived_at",
    )


def _to_kafka_messages(records: DataFrame) -> DataFrame:
    return records.selectExpr("record_key AS key", "record_value AS value", "topic")
