"""Tests for reading capture files across JSON layouts and block boundaries. The malformed files are synthetic."""

import json
from datetime import datetime

import pytest

from tapeline.jobs.replays import CaptureReplay
from tapeline.operators.messages import flatten_ticks
from tapeline.session import session_settings
from tapeline.sources.captures import read_captures, write_captures
from tapeline.sources.json_arrays import read_elements
from tapeline.sources.tables import load_table, read_stream
from tapeline.streaming.transform import FlattenJob
from tests.support import assert_same_rows, to_sorted_rows

SYMBOLS = [
    "}",
    "},{",
    '"}]',
    "\\",
    '\\"}',
    "[,]",
    "É\U0001f4c8}",
    "line\n}",
    "}" * 400,
    "plain",
]
MESSAGES = [
    {
        "data": [{"c": [symbol], "p": index, "s": symbol, "t": index, "v": 1}]
        * (index % 3),
        "type": symbol,
    }
    for index, symbol in enumerate(SYMBOLS * 3)
]
LAYOUTS = {
    "indented": json.dumps(MESSAGES, indent=4),
    "one line": json.dumps(MESSAGES, separators=(",", ":"), ensure_ascii=False),
    "pairs": " ["
    + ",\r\n".join(
        json.dumps(MESSAGES[n : n + 2])[1:-1] for n in range(0, len(MESSAGES), 2)
    )
    + "\n]\n\n",
}


@pytest.fixture
def small_blocks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


def write_files(directory, contents_by_name: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (directory / name).write_text(text, encoding="utf-8", newline="")
    return str(directory)


def test_all_layouts_yield_same_elements_across_blocks(spark, tmp_path, small_blocks):
    mixed_elements = [1, None, "},", [[{}], {}], {}]
    capture_dir = write_files(
        tmp_path, {**LAYOUTS, "scalars": json.dumps(mixed_elements), "none": " [\n] "}
    )
    elements_by_file = {}
    for file, element_no, text in (
        read_elements(spark, capture_dir).orderBy("file", "element_no").collect()
    ):
        assert element_no == len(elements_by_file.setdefault(file, []))
        elements_by_file[file].append(json.loads(text))
    assert list(elements_by_file.values()) == [
        MESSAGES,
        MESSAGES,
        MESSAGES,
        mixed_elements,
    ]


def test_hourly_captures_round_trip_as_json_arrays(spark, odd_market, tmp_path):
    messages = load_table(spark, odd_market, "trade_messages")
    capture_dir = tmp_path / "captures"
    write_captures(messages, str(capture_dir))
    captured = [
        message
        for path in capture_dir.glob("*/part-*")
        for message in json.loads(path.read_text(encoding="utf-8"))
    ]
    assert len(captured) == messages.distinct().count()
    assert {tuple(message) for message in captured} == {("data", "type")}
    ticks = read_captures(spark, str(capture_dir)).drop(
        "capture_file", "capture_hour", "message_no"
    )
    assert_same_rows(ticks, flatten_ticks(messages.distinct()).drop("msg_seq"))


@pytest.mark.parametrize(
    ("folder", "hour"), [("hour=1", datetime(1970, 1, 1, 1)), ("saved", None)]
)
def test_indented_capture_preserves_order_with_or_without_hour_partition(
    spark, tmp_path, folder, hour
):
    messages = [
        {"data": [], "type": "trade"},
        {"type": None, "data": [None, {"p": 2, "s": "A", "t": 5, "v": 3}]},
    ]
    path = write_files(
        tmp_path / folder, {"capture.json": json.dumps(messages, indent=4)}
    )
    assert to_sorted_rows(
        read_captures(spark, f"{path}/capture.json").drop("capture_file")
    ) == [
        (hour, 1, 0, None, None, None, None, None),
        (hour, 1, 1, "A", 2.0, 3.0, None, 5),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{}",
        "[{},{}",
        "[{}]}",
        "[{}],[{}]",
        "[{},]",
        "[{} {}]",
        '[{"a":"}]',
        "[{a}]",
    ],
)
def test_invalid_json_array_raises_with_file_name(spark, tmp_path, text):
    with pytest.raises(Exception, match="faulty.json is not one whole JSON array"):
        read_elements(spark, write_files(tmp_path, {"faulty.json": text})).collect()


def test_replay_publishes_each_file_once_to_consumable_topic(spark, tmp_path):
    replay = CaptureReplay(spark, str(tmp_path / "out"))
    capture_dir = write_files(
        tmp_path / "saved", {"b": LAYOUTS["indented"], "a": json.dumps(MESSAGES[:2])}
    )
    replay.publish(capture_dir)
    replay.publish(f"{capture_dir}/a")
    records = (
        replay.publish(write_files(tmp_path / "saved", {"c": LAYOUTS["pairs"]}))
        .orderBy("msg_seq")
        .collect()
    )
    expected = MESSAGES[:2] + MESSAGES + MESSAGES
    assert [
        (record.record_offset, json.loads(record.payload)) for record in records
    ] == list(enumerate(expected))
    flatten_job = FlattenJob(spark, str(tmp_path / "flat")).run(
        read_stream(spark, "raw_records", replay.topic.path)
    )
    assert flatten_job.ticks().count() == sum(
        len(message["data"]) for message in expected
    )
