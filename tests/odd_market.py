"""Generate a small market dataset, skewed towards one symbol, with as many edge cases as the schemas allow.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tapeline.functions.times import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS, MINUTE_MS
from tests.support import make_arrow_table, millis_to_datetime

# 2026-03-07 00:00 UTC. The date range includes the start of daylight saving time in New York.
START_MS = 1_772_841_600_000
DAYS = 6

HOT_SYMBOL = "ZQVAN"
REGULAR_SYMBOLS = ["AAA", "B-B", "C.C", "X:D", "EEE"]
EDGE_CASE_SYMBOLS = [
    "",
    " AAA ",
    "aaa",
    "B-low",
    'Q"T',
    "É",
    "É",
    "line\nbreak",
    "None",
    "\U0001f4c8",
    "～",
]

EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    0,
    -1,
    -DAY_MS - 7,
    2**63 - 1,
    -(2**63),
    LATEST_MS + 1,
    EARLIEST_MS - 1,
    START_MS // 1000,
]
EDGE_CASE_NUMBERS = [None, None, 0.0, -0.0, -5.0, 1e-7, 1e9]
EDGE_CASE_STAT_VALUES = [
    "None",
    "nan",
    "",
    " 101.5 ",
    "1e2",
    "+.5e3",
    "7.",
    "1e999",
    "0x10",
    "5d",
    "-3",
    "0",
    "\t4",
    "9\n",
]
EDGE_CASE_STAT_KEYS = [
    "AAA-high",
    "20260231-AAA-low",
    "00000101-AAA-pc",
    "20260308-pc",
    "20260308-AAA-HIGH",
    "20260308-AAA-vol",
    "-pc",
    "2026038-AAA-pc",
    "20260308-AAA-pc\n",
    "202603081-AAA-high",
]
EDGE_CASE_FRAMES = [
    None,
    "",
    " ",
    "{oops",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"type":"trade"}]',
    "{}",
    '{"type":"ping"}',
    '{ "type" : "ping" }\n',
    '{"type":"PING"}',
    '{"type":null}',
    '{"type":"error","msg":"x"}',
    '{"type":"trade","data":[]}',
    '{"type":"trade","data":null}',
    '{"type":"trade","data":{"p":1}}',
    '{"type":"trade","data":"[1]"}',
    '{"type":"trade","data":[null]}',
    '{"type":"trade","data":[{"p":1}]} tail',
    '{"type":"trade"}{"type":"trade"}',
    "{'type':'trade'}",
    '{"Type":"trade","DATA":[{}]}',
    '{"type":"ping","data":[{"p":1,"s":"AAA","t":5,"v":1}]}',
]
EDGE_CASE_QUOTE_BODIES = [
    None,
    "",
    "<html>",
    "{}",
    '{"pc":0}',
    '{"pc":null}',
    '{"pc":"5"}',
    '{"pc":-2}',
    '{"pc":3',
    '[{"pc":1}]',
]
MISTYPED_VALUES = [None, "12", True, [], {"a": 1}, 5, 1.5]


class EdgeCaseMarket:
    def __init__(self, seed: int, in_order: bool = False):
        self.random = random.Random(seed)
        self.in_order = in_order
        self.prices = {}

    def sometimes(self, probability, alternatives, default):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def symbol(self):
        return self.sometimes(
            0.4,
            [HOT_SYMBOL],
            self.sometimes(
                0.15, EDGE_CASE_SYMBOLS, self.random.choice(REGULAR_SYMBOLS)
            ),
        )

    def moments(self, count):
        """Yield non-contiguous sequence numbers with timestamps that cluster near midnight, skew to one day and may tie."""
        rng = self.random
        timestamps = sorted(
            START_MS
            + self.sometimes(0.4, [2], rng.randrange(DAYS)) * DAY_MS
            + rng.randrange(-240, 1200) * 15_000
            for _ in range(count)
        )
        for index, millis in enumerate(timestamps):
            offset_ms = (
                0
                if self.in_order
                else self.sometimes(0.03, [-DAY_MS, DAY_MS, -MINUTE_MS], 0)
            )
            micros = 0 if self.in_order else self.sometimes(0.2, [1, 999], 0)
            yield 7 * index - 100, millis_to_datetime(millis + offset_ms) + timedelta(
                microseconds=micros
            ), millis

    def trade(self, millis, edge_case_numbers):
        symbol = self.symbol()
        self.prices[symbol] = round(
            self.prices.get(symbol, 100.0) * self.random.uniform(0.994, 1.006), 1
        )
        delay = self.sometimes(
            0.2,
            [1, 2 * MINUTE_MS, -2 * MINUTE_MS, HOUR_MS, DAY_MS, -DAY_MS, 7 * DAY_MS],
            0,
        )
        return {
            "c": self.random.choice(
                [None, [], ["1"], ["1", "8"], ["8", "8", None], [None]]
            ),
            "p": self.sometimes(
                0.04,
                edge_case_numbers,
                self.prices[symbol] * self.sometimes(0.02, [0.8, 10], 1),
            ),
            "s": self.sometimes(0.02, [None], symbol),
            "t": self.sometimes(0.04, EDGE_CASE_TIMESTAMPS, millis - delay),
            "v": self.sometimes(
                0.04,
                edge_case_numbers,
                self.random.choice([100.0, 100.0, 900.0, 0.1, 2500.0]),
            ),
        }

    def messages(self, count, edge_case_numbers):
        trades = []
        for seq, arrival_time, millis in self.moments(count):
            trade_count = 130 if seq == 600 else self.random.choice([0, 1, 1, 2, 3, 9])
            new_trades = [
                self.trade(millis, edge_case_numbers) for _ in range(trade_count)
            ]
            trades = self.sometimes(
                0.1, [trades, new_trades + new_trades[:1]], new_trades
            )
            yield seq, arrival_time, self.sometimes(
                0.08, [None, "", "odd"], "trade"
            ), trades

    def frames(self, count):
        for seq, arrival_time, trade_type, trades in self.messages(
            count, EDGE_CASE_NUMBERS
        ):
            data = [
                self.sometimes(0.02, [None, 3, "x", [1]], self.damaged(trade, 0.01))
                for trade in trades
            ]
            message = self.damaged({"data": data, "type": trade_type}, 0.01)
            json_options = self.sometimes(
                0.3, [{"indent": 1}, {}], {"separators": (",", ":")}
            )
            payload = json.dumps(message, ensure_ascii=seq % 2 == 0, **json_options)
            yield seq, arrival_time, self.sometimes(0.15, EDGE_CASE_FRAMES, payload)

    def damaged(self, fields, probability):
        retained_fields = {
            name: value
            for name, value in fields.items()
            if self.random.random() > probability
        }
        return {
            name: self.sometimes(probability, MISTYPED_VALUES, value)
            for name, value in retained_fields.items()
        }

    def redelivered(self, rows):
        return [row for row in rows for _ in range(self.sometimes(0.05, [2, 3], 1))]

    def raw_records(self):
        offsets = [5, 2**40, 0]
        for seq, arrival_time, payload in self.frames(500):
            partition = self.random.randrange(3 if seq > 2_500 else 2)
            offsets[partition] += self.sometimes(0.05, [2, 40], 1)
            yield seq, partition, offsets[partition], arrival_time, payload

    def processed_records(self):
        for seq, arrival_time, millis in self.moments(500):
            tick = self.trade(millis, EDGE_CASE_NUMBERS)
            values = dict(
                symbol=tick["s"],
                price=tick["p"],
                volume=tick["v"],
                high=101.5,
                low=0.0,
                previous_close=100,
            )
            values.update(
                price_change=1.0, change_percentage="Infinity", trade_type="trade"
            )
            values["ts"] = self.sometimes(0.1, [millis + 0.75, -0.5, 1e30], tick["t"])
            key = self.sometimes(
                0.05, [None, "AAA", '{"symbol":1}'], json.dumps({"symbol": tick["s"]})
            )
            payload = json.dumps(self.damaged(values, 0.02))
            yield seq, arrival_time, key, self.sometimes(
                0.25, [None, None, None, "{", "[]"], payload
            )

    def stat_writes(self):
        for seq, written_at, _ in self.moments(900):
            key = f"{written_at:%Y%m%d}-{self.symbol()}-{self.random.choice(['high', 'high', 'low', 'pc'])}"
            value = self.sometimes(
                0.2, EDGE_CASE_STAT_VALUES, str(self.random.randrange(190, 210) / 2)
            )
            yield seq, written_at, self.sometimes(0.06, EDGE_CASE_STAT_KEYS, key), value

    def quote_responses(self):
        for seq, requested_at, _ in self.moments(400):
            run_id = self.sometimes(0.4, [-1], seq // 70)
            error_rate = 0.005 if run_id == -1 else 0.1
            body = self.sometimes(
                2 * error_rate,
                EDGE_CASE_QUOTE_BODIES,
                json.dumps({"pc": self.random.randrange(190, 210) / 2}),
            )
            yield seq, run_id, requested_at.date(), self.symbol(), self.sometimes(
                error_rate, [None, 203, 429], 200
            ), body

    def consumer_commits(self):
        """Yield commits with frequent restarts and skipped, rewound or out-of-range offsets. Partition 3 has no records."""
        start_offsets = [5, 2**40, 0, 0]
        for index, (seq, committed_at, _) in enumerate(self.moments(500)):
            partition = self.random.randrange(len(start_offsets))
            offset = (
                start_offsets[partition] + index + self.sometimes(0.2, [-40, 70], 0)
            )
            group = self.sometimes(0.3, ["Main", "main ", None, "rare"], "main")
            yield seq, committed_at, group, index // 45, partition, self.sometimes(
                0.06, [None, -1, 0, 2**62], offset
            )

    def tables(self) -> dict[str, list]:
        edge_case_numbers = [*EDGE_CASE_NUMBERS, float("nan"), float("inf")]
        ticks = [
            (
                seq,
                pos,
                tick["s"],
                tick["p"],
                tick["v"],
                trade_type,
                tick["t"],
                arrival_time,
            )
            for seq, arrival_time, trade_type, trades in self.messages(
                1200, edge_case_numbers
            )
            for pos, tick in enumerate(trades)
        ]
        messages = [
            (
                seq,
                arrival_time,
                trade_type,
                self.sometimes(0.05, [None, [None, *trades]], trades),
            )
            for seq, arrival_time, trade_type, trades in self.messages(
                500, edge_case_numbers
            )
        ]
        watchlists = [
            (self.random.randrange(5), self.sometimes(0.1, ["NEVER"], self.symbol()))
            for _ in range(50)
        ]
        return {
            "ticks": self.redelivered(ticks),
            "feed_frames": list(self.frames(500)),
            "raw_records": self.redelivered(self.raw_records()),
            "trade_messages": self.redelivered(messages),
            "processed_records": self.redelivered(self.processed_records()),
            "stat_writes": list(self.stat_writes()),
            "quote_responses": list(self.quote_responses()),
            "watchlists": watchlists,
            "consumer_commits": self.redelivered(self.consumer_commits()),
        }


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, in_order: bool = False
) -> None:
    """Write all nine tables as Parquet. With `in_order`, arrival times are non-decreasing in sequence order."""
    for table, rows in EdgeCaseMarket(seed, in_order).tables().items():
        pq.write_table(make_arrow_table(table, rows), output_dir / f"{table}.parquet")
