"""Fuzz message decoding against Python's JSON parser, using randomly mutated synthetic messages."""

import json
import random

import pytest

from tapeline.operators.messages import decode_messages
from tests.support import EPOCH, make_dataframe

MESSAGE = (
    '{"data":[{"c":["2","17"],"p":184.07,"s":"AB","t":1772463600123,"v":100},'
    '{"c":null,"p":-0.5,"s":"C","t":5,"v":1e2}],"type":"trade"}'
)
FUZZ_FRAGMENTS = [
    *'{}[]",:.-+e09 \t\n\\/\x00é',
    *[
        "",
        "",
        "null",
        "true",
        "NaN",
        "\\u0041",
        "9" * 19,
        "0" * 40,
        '"p":"x",',
        '"type":1,',
        '"data":[],',
        "{},",
    ],
]


def mutate_text(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(FUZZ_FRAGMENTS)
            + text[position + rng.choice([0, 0, 1, 3]) :]
        )
    return text


def reference_decode(text: str) -> dict:
    def reject_constant(constant):
        raise ValueError(constant)

    def typed_or_none(expected_type, value):
        return value if type(value) is expected_type else None

    def decode_tick(element):
        conditions = typed_or_none(list, element.get("c"))
        ts = typed_or_none(int, element.get("t"))
        numeric_fields = {
            key: float(element[key]) if type(element.get(key)) in (int, float) else None
            for key in "pv"
        }
        return {
            "c": conditions and [typed_or_none(str, code) for code in conditions],
            "s": typed_or_none(str, element.get("s")),
            "t": ts if ts is not None and -(2**63) <= ts < 2**63 else None,
            **numeric_fields,
        }

    try:
        message = typed_or_none(dict, json.loads(text, parse_constant=reject_constant))
    except ValueError:
        message = None
    fields = message or {}
    data = typed_or_none(list, fields.get("data"))
    return {
        "readable": message is not None,
        "has_type": "type" in fields,
        "trade_type": typed_or_none(str, fields.get("type")),
        "trades": data
        and [
            decode_tick(element) if isinstance(element, dict) else None
            for element in data
        ],
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_fuzzed_messages_match_reference_decoder(spark, seed):
    rng = random.Random(seed)
    frames = make_dataframe(
        spark,
        "feed_frames",
        [(seq, EPOCH, mutate_text(MESSAGE, rng)) for seq in range(20_000)],
    )
    for row in (
        decode_messages(frames.select("payload"), keep_conditions=True)
        .toArrow()
        .to_pylist()
    ):
        assert row == {"payload": row["payload"], **reference_decode(row["payload"])}
