"""Topic and socket jobs with stand-ins for the reader and writer; no broker is needed."""

import os

from learnlens import __main__ as command_line
from learnlens.plans import catalog
from learnlens.streaming import jobs, sinks, sources


class Recorder:
    """Notes every call of a reader or writer chain and returns itself."""

    def __init__(self):
        self.calls = []
        self.readStream = self.writeStream = self.write = self

    def __getattr__(self, name):
        def call(*args):
            self.calls.append((name, *args))
            return self
        return call


def test_topic_reader_starts_at_the_earliest_record():
    spark = Recorder()
    sources.read_kafka_stream(spark, "host:9092", "views")
    assert spark.calls == [("format", "kafka"), ("option", "kafka.bootstrap.servers", "host:9092"),
                           ("option", "subscribe", "views"), ("option", "startingOffsets", "earliest"),
                           ("load",)]


def test_socket_reader_stamps_lines(spark):
    reader = Recorder()
    sources.read_socket_stream(reader, "localhost", 9999)
    assert reader.calls[:5] == [("format", "socket"), ("option", "host", "localhost"),
                                ("option", "port", 9999), ("option", "includeTimestamp", True), ("load",)]


def test_topic_writers():
    records = Recorder()
    catalog.publish_records(records, "host:9092", "views")
    assert records.calls == [("select", "key", "value"), ("format", "kafka"),
                             ("option", "kafka.bootstrap.servers", "host:9092"),
                             ("option", "topic", "views"), ("save",)]
    stream = Recorder()
    sinks.topic_writer(stream, "host:9092", "views", "/shared/checkpoint")
    assert ("option", "checkpointLocation", "/shared/checkpoint") in stream.calls


def test_publish_views_command(spark, sf0001, monkeypatch):
    sent = []
    monkeypatch.setattr(catalog, "publish_records", lambda *args: sent.append(args))
    command_line.main(["publish-views", "--tables", sf0001, "--servers", "host:9092", "--topic", "views"])
    (records, servers, topic), = sent
    assert (servers, topic) == ("host:9092", "views")
    assert records.columns == ["key", "value", "timestamp"]
