"""Tests for message decoding and validation. All frames, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tapeline.operators.changelog import decode_payloads
from tapeline.operators.cleaning import default_trade_type, drop_incomplete
from tapeline.operators.messages import decode_messages, flatten_ticks, validate_frames
from tapeline.sources.tables import load_table
from tests.support import EPOCH, data_folder, make_dataframe, to_sorted_rows


def frames(spark, payloads):
    return make_dataframe(
        spark,
        "feed_frames",
        [(index, EPOCH, payload) for index, payload in enumerate(payloads)],
    )


def in_order(df, column):
    return df.orderBy("msg_seq").select(column).toArrow()[column].to_pylist()


def test_validate_frames_assigns_expected_verdicts(spark):
    expected = {
        None: "not_object",
        "": "not_object",
        "{oops": "not_object",
        '{"type":"trade","data":[{}]},"tapeline: end of document"] junk': "not_object",
        '[{"type":"trade"}]': "not_object",
        '{"type":"trade","data":[1]} tail': "not_object",
        '{"type":"trade","data":[1]}]': "not_object",
        '{"type":"trade","data":[1]},{}': "not_object",
        '{"type":"trade","data":[1,]}': "not_object",
        '{"type":"trade","data":[NaN]}': "not_object",
        '{"data":[{"p":1,"type":"trade"}]}': "no_type",
        '{"type":"ping"}': "ping",
        '{"type":"\\u0070ing"}': "ping",
        '{"type":"trade","type":"ping","data":[1]}': "ping",
        '{"type":"PING"}': "no_data",
        '{"type":"trade","data":[]}': "no_data",
        '{"type":"trade","data":{"p":1}}': "no_data",
        '{"type":"trade","data":[1],"data":null}': "no_data",
        '{"type":null,"data":[null]}': "accepted",
        ' {\n"data" : [{"p":"x"}], "type" : 3}\n': "accepted",
    }
    assert in_order(validate_frames(frames(spark, expected)), "verdict") == list(
        expected.values()
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    elements = [
        '{"p":"1.5","s":7,"t":1.0,"v":true,"c":"x"}',
        '{"p":1,"p":2.5e1,"s":"7","t":9223372036854775807,"v":12345678901234567890,"c":["a",1,null,"a"]}',
        '{"p":1,"p":"late","s":{"a":1,"a":2},"t":9223372036854775808,"v":-0.25,"c":[]}',
        '"{\\"p\\":1}"',
    ]
    decoded = decode_messages(
        frames(spark, [f'{{"data":[{",".join(elements)}]}}']), keep_conditions=True
    )
    assert in_order(decoded, "trades")[0] == [
        {"c": None, "p": None, "s": None, "t": None, "v": None},
        {
            "c": ["a", None, None, "a"],
            "p": 25.0,
            "s": "7",
            "t": 2**63 - 1,
            "v": 1.2345678901234567e19,
        },
        {"c": [], "p": None, "s": None, "t": None, "v": -0.25},
        None,
    ]


@pytest.mark.parametrize("keep_conditions", [False, True])
def test_decode_messages_fast_path_matches_general_path(
    spark, odd_market, keep_conditions
):
    tick = '{"c":["1",null],"p":0.123456789012345678,"s":"É","t":999999999999999999,"v":999999999999999999}'
    long_message = frames(
        spark, [f'{{"data":[{",".join([tick] * 20_000)}],"type":null}}']
    )
    for feed_frames in (
        load_table(spark, odd_market, "feed_frames"),
        load_table(spark, data_folder("sf0.01"), "feed_frames"),
    ):
        compact = feed_frames.union(long_message)
        padded = compact.withColumn("payload", F.concat(F.lit(" "), "payload"))
        fast_path_df, general_path_df = (
            decode_messages(df, keep_conditions).drop("payload")
            for df in (compact, padded)
        )
        assert to_sorted_rows(fast_path_df) == to_sorted_rows(general_path_df)


def test_decode_payloads_fast_path_matches_general_path(spark):
    compact = load_table(spark, data_folder("sf0.01"), "processed_records")
    padded = compact.withColumn("payload", F.concat(F.lit(" "), "payload"))
    assert to_sorted_rows(decode_payloads(compact).drop("payload")) == to_sorted_rows(
        decode_payloads(padded).drop("payload")
    )


def test_drops_only_incomplete_ticks_from_message(spark):
    data = [{"p": "x", "s": "A", "t": 1, "v": 1}, None, {"p": 0, "s": "B-B", "v": 0}]
    ticks = flatten_ticks(
        decode_messages(frames(spark, [json.dumps({"data": data, "type": None})]))
    )
    assert ticks.count() == 3
    assert to_sorted_rows(default_trade_type(drop_incomplete(ticks))) == [
        (0, 2, "B-B", 0.0, 0.0, "UNKNOWN", None)
    ]


def test_payload_timestamps_are_rounded_down(spark):
    expected = {
        "1.77246362E12": 1772463620000,
        "7.9": 7,
        "-0.5": -1,
        "1e19": None,
        '"5"': None,
        "true": None,
    }
    decoded = decode_payloads(
        frames(spark, [f'{{"ts":{raw_ts}}}' for raw_ts in expected]), ["ts"]
    )
    assert in_order(decoded, "ts") == list(expected.values())
