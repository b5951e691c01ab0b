"""A fake Kafka data source that has the connector's schema but needs no broker.

The broker address is a directory path. Each write stores a pickled list of messages there.
"""

import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class FakeConnector(DataSource):
    def schema(self):
        return (
            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
            "timestamp TIMESTAMP, timestampType INT"
        )

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options)


class _Client:
    def __init__(self, options):
        assert "password=" in options["kafka.sasl.jaas.config"]
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topics = options.get("subscribe", "").split(",")

    def fetch(self) -> list[tuple]:
        files = sorted(self.folder.iterdir())
        messages = [
            message for file in files for message in pickle.loads(file.read_bytes())
        ]
        return [
            (key, value, topic, 0, offset, datetime.now(UTC), 0)
            for offset, (key, value, topic) in enumerate(messages)
            if topic in self.topics
        ]

    def write(self, rows):
        messages = [(row.key, row.value, row.topic) for row in rows]
        (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(messages))
        return WriterCommitMessage()


class _Reader(_Client, DataSourceReader):
    def read(self, partition):
        yield from self.fetch()


class _StreamReader(_Client, SimpleDataSourceStreamReader):
    """A stream reader that emits all messages available at startup as a single micro-batch."""

    def initialOffset(self):
        return {"drained": False}

    def read(self, start):
        return iter([] if start["drained"] else self.fetch()), {"drained": True}

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class _Writer(_Client, DataSourceWriter):
    pass


class _StreamWriter(_Client, DataSourceStreamWriter):
    pass
