"""Generate a small source dataset with a high rate of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists,
so ties, duplicates and hot keys are common. Only the source system's key constraints are guaranteed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from starloom.sources.layouts import LAYOUTS

EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "01",
    "+1",
    "-1",
    " 1",
    "1\n",
    "1.0",
    "1e2",
    "٣",
    "999",
    "1000",
    "9" * 9,
    "9" * 10,
]
EDGE_CASE_AMOUNTS = [
    *(None, "", "abc", "1,50", ".5", "5.", "+5", " 5", "5\n", "1e2", "NaN", "-", "--1"),
    *(
        "0",
        "-0.004",
        "-0.005",
        "-3",
        "1.005",
        "007.50",
        "99999999.99",
        "99999999.995",
        "100000000",
    ),
    *("0" * 45 + "2.5", "2." + "4" * 45, "9" * 45),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2017",
        "2017-02-30",
        "2017-13-01",
        "0000-01-01",
        "17-01-01",
        "2017-01-01T10:00:00",
    ),
    *(
        "2017-01-01 24:00:00",
        "2017-01-01 10:60:00",
        "2017-01-01 10:00:60",
        "2017-01-01 10:00",
        "2017-01-01 ",
    ),
    *(
        "2017-01-01 10:00:00.5",
        "2017-01-01\n",
        "2017-1-5",
        "2017-1-5 3:4:5",
        "2016-02-29",
        "2017-10-15 00:30:00",
    ),
    *(
        "2015-12-31 23:59:59",
        "2016-01-01",
        "2019-12-31 23:59:59",
        "2020-01-01",
        "0001-01-02",
        "1582-10-10",
    ),
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "canceled",
    "unavailable",
    "Canceled",
    "DELIVERED",
    "shipped",
    "s" * 20,
    "s" * 21,
]
ZIPS = ["01310", "1310", "013109", "99999", "", None]
CITIES = ["rio", "Rio", "rio ", "são, paulo", 'the "old" town', "back\\slash", "", None]
STATES = ["SP", "SP", "SP", "RJ", "sp", "", "ALL STATES", None]
CATEGORIES = ["casa", "casa", "lar", "Casa", "jardim", "moda", "ﬁ", "😀", "", None]
PAYMENT_TYPES = [
    "credit_card",
    "boleto",
    "voucher",
    "VOUCHER",
    "debit_card",
    "gift__a-b",
    "unknown",
    "",
    None,
]
FEED_TIMESTAMPS = [
    datetime(2019, 6, 30),
    datetime(2019, 7, 1, 2),
    *(datetime(2019, 7, day, 2) for day in (5, 12, 19)),
]


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, edge_cases: Sequence, rate: float = 0.1
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < rate else default

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def member(self, prefix: str, count: int) -> str | None:
        return self.mostly(
            f"{prefix}{self.mostly(self.random.randrange(count), [0], 0.3)}",
            [None, "", "😀", "ﬁ"],
        )

    def time(self, base_time: datetime, day_offsets: Sequence[int]) -> str | None:
        return self.mostly(
            str(base_time + timedelta(days=self.pick(day_offsets))),
            EDGE_CASE_TIMESTAMPS,
        )

    def amount(self) -> str | None:
        return self.mostly(
            self.pick(["0.00", "9.50", "10", "10.00", "33.33"]), EDGE_CASE_AMOUNTS
        )

    def address(self) -> tuple:
        field_options = zip(
            ("01310", "rio", self.pick(["SP", "SP", "RJ"])), (ZIPS, CITIES, STATES)
        )
        return tuple(
            self.mostly(default, edge_cases, 0.3)
            for default, edge_cases in field_options
        )

    def customer(self, index: int) -> tuple:
        return f"c{index}", self.member("person", 150) or "", *self.address()

    def bought_at(self, index: int) -> datetime:
        return datetime(2016, 10, 1, 12) + timedelta(days=index % 80 * 12)

    def order(self, index: int) -> tuple:
        purchased_at = self.bought_at(index)
        customer_id = self.mostly(f"c{index}", [None, "nobody", "c1", "c2"])
        timestamps = [
            self.time(purchased_at, day_offsets)
            for day_offsets in ([0], [1], [2, 3, 4], [-1, 0, 5, 10, 11, 40], [-3, 10])
        ]
        return (
            self.order_id(index),
            customer_id,
            self.mostly("delivered", EDGE_CASE_STATUSES, 0.2),
            *timestamps,
        )

    def order_id(self, index: int) -> str:
        return {7: "o" * 32, 8: "o" * 33, 9: ""}.get(index, f"o{index}")

    def lines(self, order_index: int) -> list[tuple]:
        item_count = 260 if order_index in (3, 4) else self.pick([0, 1, 1, 2, 3, 5])
        item_ids = dict.fromkeys(
            self.mostly(str(n + 1), EDGE_CASE_NUMBERS[1:], 0.05)
            for n in range(item_count)
        )
        return [
            (
                self.order_id(order_index),
                item_id,
                self.member("p", 70),
                self.member("s", 40),
            )
            + (
                self.time(self.bought_at(order_index), [3]),
                self.amount(),
                self.amount(),
            )
            for item_id in item_ids
        ]

    def payments(self, order_index: int) -> list[tuple]:
        sequence_numbers = dict.fromkeys(
            self.mostly(str(n + 8), EDGE_CASE_NUMBERS[1:], 0.2)
            for n in range(self.pick([0, 1, 1, 2, 4]))
        )
        return [
            (
                self.order_id(order_index),
                seq,
                self.pick(PAYMENT_TYPES),
                "1",
                self.amount(),
            )
            for seq in sequence_numbers
        ]

    def product(self, index: int, rate: float = 0.1) -> tuple:
        return (
            f"p{index}",
            self.pick(CATEGORIES),
            *(self.mostly(str(index % 5), EDGE_CASE_NUMBERS, rate) for _ in range(7)),
        )

    def seller(self, index: int) -> tuple:
        return f"s{index}", *self.address()

    def csv_line(self, row: Sequence, max_lengths: Sequence[int]) -> str:
        fields = []
        for value, max_length in zip(row, max_lengths):
            value = (value or "").replace("\n", " ")[:max_length]
            omit_quotes = not set(value) & set(',"') and self.pick([True, False])
            fields.append(
                value if omit_quotes else '"' + value.replace('"', '""') + '"'
            )
        return ",".join(fields[: self.mostly(None, [1, -1], 0.05)]) + self.mostly(
            "", ["\r"]
        )

    def delivery(self) -> list[tuple]:
        indices = [*self.random.choices(range(5, 400), k=40), *range(400, 440)]
        row_factories = {
            "customers": lambda: [self.customer(n) for n in indices],
            "orders": lambda: [self.order(n) for n in indices],
            "order_items": lambda: [row for n in indices for row in self.lines(n)],
            "payments": lambda: [row for n in indices for row in self.payments(n)]
            + [("o1", "1", "store_credit")],
            "products": lambda: [self.product(n, rate=0) for n in range(55, 68)],
            "sellers": lambda: [self.seller(n) for n in range(25, 38)],
            "categories": lambda: [("moda", "fashion")],
        }
        files = [
            (
                layout,
                [
                    self.csv_line(row, list(LAYOUTS[layout].limits.values()))
                    for row in make_rows()
                ]
                + ["", "\r", ","],
            )
            for layout, make_rows in [*row_factories.items(), *row_factories.items()]
        ]
        malformed_lines = [
            's1,a"b',
            's1,"open',
            's1,"a"b',
            's1, "a"',
            "s1,,,,",
            f"s1,{'9' * 21}",
            '"s1"\r\r',
        ]
        malformed_lines.append(f'"{"x" * 60}",,,,"')
        files += [("sellers", ["s39,1,refused,XX", line]) for line in malformed_lines]
        files += [
            ("sellers", [f's38,1,"{"😀" * 99}"""']),
            ("sellers", []),
            ("reviews", ["r1,5"]),
            ("reviews", [""]),
        ]
        files += [("products", ["p56,casa,1,1,1,1,1,1,1", "p69,casa,1,1,1,heavy"])]
        lines = [
            (file_id, layout, line_no, text)
            for file_id, (layout, texts) in enumerate(files)
            for line_no, text in enumerate(['\ufeff"header', *texts], 1)
        ]
        return self.random.sample(
            [(line_id, *rest) for line_id, rest in enumerate(lines)], len(lines)
        )

    def batches(self) -> list[tuple]:
        rows = []
        for batch_id in range(1, 60, 2):
            start = datetime(2019, 1, 1, 2, 0, 0, 900_000) + timedelta(days=batch_id)
            end = self.mostly(start + timedelta(seconds=60.2), [None], 0.3)
            status = self.pick(
                ["SUCCESS", "SUCCESS_WITH_ERRORS", "FAILED", "RUNNING", "running"]
            )
            rows.append(
                (
                    batch_id,
                    self.mostly("FULL", ["CUSTOMER_DELTA"], 0.3),
                    None,
                    start,
                    end,
                    status,
                )
            )
        return [*rows, (70, "FULL", "RAW_DIR", datetime(2019, 6, 30), None, "SUCCESS")]

    def error(self, error_id: int) -> tuple:
        logged_at = datetime(2019, 1, 1) + timedelta(
            minutes=5 * self.random.randrange(60), microseconds=self.pick([0, 0, 1])
        )
        batch_id = self.mostly(self.random.randrange(1, 66, 2), [11], 0.3)
        error_fields = (
            self.mostly("FACT_SALES", ["STAGE"]),
            self.member("o1|", 20),
            self.pick([-6502, -2291, -1400, None]),
        )
        return (
            error_id,
            batch_id,
            logged_at,
            *error_fields,
            self.pick(["first\nsecond", None]),
        )


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    feed_rows = [
        (timestamp, *generator.customer(n))
        for timestamp in FEED_TIMESTAMPS
        for n in generator.random.sample(range(430), 40)
    ]
    updates = [
        (
            n,
            generator.pick(FEED_TIMESTAMPS),
            *generator.order(generator.random.randrange(300, 410)),
        )
        for n in range(150)
    ]
    return {
        "raw_customers": [generator.customer(n) for n in range(410)],
        "raw_orders": [generator.order(n) for n in range(400)],
        "raw_order_items": generator.with_copies(
            [row for n in range(410) for row in generator.lines(n)]
        ),
        "raw_payments": generator.with_copies(
            [row for n in range(415) for row in generator.payments(n)]
        ),
        "raw_products": [generator.product(n) for n in range(60)],
        "raw_sellers": [generator.seller(n) for n in range(32)],
        "raw_categories": [
            ("casa", "home"),
            ("lar", "home"),
            ("jardim", None),
            ("ﬁ", ""),
        ],
        "customer_feed": generator.with_copies(
            [*feed_rows, (FEED_TIMESTAMPS[-2], "c900", "newcomer", "1", "rio", "RJ")]
        ),
        "order_updates": generator.with_copies(updates),
        "landing_lines": generator.delivery(),
        "etl_batch": generator.batches(),
        "etl_error_log": [generator.error(n) for n in range(400)],
    }
