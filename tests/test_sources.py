"""Tests for Kafka connector options, record conversion and working directories."""

import json
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from tapeline.jobs.stat_store import statistics_from_write_log
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources import kafka
from tapeline.sources.workspace import shared_folder, work_folder
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.transform import TransformJob, processed_records
from tests.support import EPOCH, make_dataframe, to_sorted_rows


def test_kafka_records_are_ordered_by_header_with_offset_and_partition_fallback(spark):
    producer_record = kafka.as_kafka_rows(
        make_dataframe(spark, "raw_records", [(70, 0, 0, EPOCH, "{}")])
    ).first()
    rows = [
        (None, producer_record.value.encode(), 2, 9, EPOCH, producer_record.headers)
    ]
    rows += [
        (None, None, partition, offset, EPOCH, None)
        for partition, offset in [(0, 7), (1, 6), (0, 6)]
    ]
    with_header, *without_header = (
        kafka.as_raw_records(spark.createDataFrame(rows, kafka.BROKER_RECORD_SCHEMA))
        .orderBy("msg_seq")
        .collect()
    )
    assert (
        with_header.msg_seq,
        with_header.partition_no,
        with_header.record_offset,
        with_header.payload,
    ) == (70, 2, 9, "{}")
    assert [
        (record.partition_no, record.record_offset) for record in without_header
    ] == [(0, 6), (1, 6), (0, 7)]


def test_records_with_same_offset_in_different_partitions_are_not_deduplicated(
    spark, tmp_path
):
    payloads = [
        json.dumps({"data": [{"s": symbol, "p": 1, "v": 1, "t": 1}]}).encode()
        for symbol in "AB"
    ]
    rows = [
        (None, payload, partition, 0, EPOCH, None)
        for partition, payload in enumerate(payloads)
    ]
    spark.createDataFrame(rows, kafka.BROKER_RECORD_SCHEMA).write.parquet(
        str(tmp_path / "topic")
    )
    job = TransformJob(
        spark,
        str(tmp_path / "transform"),
        statistics_from_write_log(lambda: make_dataframe(spark, "stat_writes", [])),
    )
    job.run(kafka.as_raw_records(kafka.Topic(str(tmp_path / "topic")).read(spark)))
    serving = ServingJob(spark, str(tmp_path / "serving"), ARRIVAL_ORDER).run(
        processed_records(spark, job.folder)
    )
    assert to_sorted_rows(serving.table.read().select("symbol")) == [("A",), ("B",)]


def test_keyed_records_are_published_in_arrival_order(spark):
    rows = [(2, 0, "k", "c"), (1, 1, "k", "b"), (1, 0, "k", "a")]
    records = spark.createDataFrame(
        rows, "msg_seq bigint, pos int, record_key string, payload string"
    )
    assert kafka.as_kafka_rows(records).collect() == [
        ("k", "a"),
        ("k", "b"),
        ("k", "c"),
    ]


def test_consumer_and_client_options_are_passed_through_to_connector():
    # Dummy credential for testing only.
    client_options = {
        "security.protocol": "SASL_SSL",
        "sasl.jaas.config": 'password="a=b, c";',
    }
    topic = kafka.Topic(
        "kafka://a:1,b:2/raw",
        "Charts",
        '{"raw":{"0":5}}',
        500,
        client_options=client_options,
    )
    common_options = {
        "kafka.bootstrap.servers": "a:1,b:2",
        **{f"kafka.{name}": value for name, value in client_options.items()},
    }
    assert topic.writer_options() == {**common_options, "topic": "raw"}
    assert topic.reader_options() == {
        **common_options,
        "subscribe": "raw",
        "kafka.group.id": "Charts",
        "startingOffsets": '{"raw":{"0":5}}',
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
    }
    assert "password" not in repr(topic)
    topic_with_start_time = kafka.Topic(
        "kafka://a:1/raw", start=datetime(1970, 1, 2, tzinfo=UTC)
    )
    assert topic_with_start_time.reader_options()["startingTimestamp"] == "86400000"
    with pytest.raises(ValueError):
        kafka.Topic("kafka://a:1").reader_options()


def test_work_folders_are_unique_and_under_shared_folder(spark):
    assert work_folder(spark, "job") != work_folder(spark, "job")
    assert work_folder(spark, "job").startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context,
        conf={"spark.checkpoint.dir": "hdfs://shared/work/"},
    )
    assert shared_folder(configured_session) == "hdfs://shared/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
