"""Generate a small edge-case shop dataset that satisfies the tables' key and NOT NULL constraints.

All rows, including the malformed messages, are synthetic test data. Values are sampled from short
lists so that ties, duplicates and boundary values occur frequently.
"""

import json
import math
import random
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from shelfpulse.schemas import SHOP_TABLES
from tests.support import add_parquet_file, to_epoch_micros

PRODUCT_IDS = [7, 7, 7, 0, -3, 2**40, 99]
ORDER_IDS = [*range(-2, 60), 2**62]
QUANTITIES = [0, 1, 10, 11, 11, 25, -7, 2**31 - 1, -(2**31)]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "-0.01", "19.99", "99999999.99", "-99999999.99")
]
AVERAGES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -2.5,
    10.0,
    10.5,
    11.0,
    40.0,
    2e9,
]
HOURS = [None, -7, 0, 5, 6, 23, 24, 2**31 - 1]
TEXTS = [None, "", " ", "toys", "Toys", "toys ", "ż\n", "x" * 101, "x" * 256]
NUMBER_TEXTS = [
    None,
    "",
    "3",
    "3",
    "3",
    " -4 ",
    "+0",
    "1.005",
    "1e2",
    "2147483648",
    "99999999.995",
]
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:55.5",
        "1970-01-01 00:00:00",
        "2025-02-21 23:59:50",
        "2025-02-22 00:00:00",
        "2025-03-01 23:59:59.999999",
        "2025-03-02 00:00:00",
        "2025-03-02 00:00:03",
        "2025-03-02 00:00:10",
        "2025-03-02 00:00:20",
        "2025-03-02 00:10:10",
        "2025-03-03 00:00:00",
        "2025-03-03 00:00:00.000001",
        "2025-03-08 00:00:00",
        "2025-03-09 02:30:00",
    )
]
EXTREME_TIMESTAMPS = [datetime(1, 1, 2), datetime(1582, 10, 4), datetime(9999, 12, 30)]
NULLABLE_TIMESTAMPS = [None, *EXTREME_TIMESTAMPS, *TIMESTAMPS]


class EdgeCaseShopGenerator:
    """Generate random rows for each shop table using the method named after that table."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        for table_name, schema in SHOP_TABLES.items():
            rows = getattr(self, table_name)()
            self._random.shuffle(rows)
            for file_rows in (rows[::2], rows[1::2]):
                add_parquet_file(
                    output_dir / f"{table_name}.parquet", file_rows, schema
                )
        return str(output_dir)

    def _one_each(self, *value_pools: list) -> tuple:
        return tuple(map(self._random.choice, value_pools))

    def _most(self, keys) -> list:
        return [key for key in dict.fromkeys(keys) if self._random.random() < 0.7]

    def _with_copies(self, rows: list) -> list:
        return rows + self._random.choices(rows, k=20) + rows[:1] * (len(rows) // 2)

    def _numbered(self, *value_pools: list) -> list:
        return self._with_copies(
            [(3 * n - 9, *self._one_each(*value_pools)) for n in range(150)]
        )

    def _order(self, order_id: int) -> tuple:
        values = self._one_each(
            [None, *PRODUCT_IDS], QUANTITIES, AMOUNTS, NULLABLE_TIMESTAMPS
        )
        return order_id, *values

    def products(self) -> list:
        return [
            (product_id, *self._one_each(TEXTS[1:], AMOUNTS, TEXTS))
            for product_id in (7, 0, -3, 2**40, 5)
        ]

    def source_orders(self) -> list:
        return [self._order(order_id) for order_id in self._most(ORDER_IDS)]

    def bronze_orders(self) -> list:
        keys = self._most(product(ORDER_IDS, self._random.sample(TIMESTAMPS, 3)))
        return self._with_copies(
            [(*self._order(order_id), loaded_at) for order_id, loaded_at in keys]
        )

    def product_intake(self) -> list:
        return self._numbered(
            [None, None, 11, *PRODUCT_IDS], TEXTS, NUMBER_TEXTS, TEXTS
        )

    def order_intake(self) -> list:
        order_ids = [None, None, 1, 2, 100, 101]
        return self._numbered(
            order_ids,
            [None, *PRODUCT_IDS],
            NUMBER_TEXTS,
            NUMBER_TEXTS,
            NULLABLE_TIMESTAMPS,
        )

    def change_log(self) -> list:
        metadata_pools = (
            ["public"] * 9 + ["Public"],
            ["orders"] * 9 + ["orders "],
            list("cccuuuddrC"),
        )
        order_pools = (
            [None, *values]
            for values in (ORDER_IDS[:25], PRODUCT_IDS, QUANTITIES, AMOUNTS)
        )
        return self._numbered(
            TIMESTAMPS, *metadata_pools, *order_pools, NULLABLE_TIMESTAMPS
        )

    def order_messages(self) -> list:
        log_positions = self._most(product([*range(130), 2**40], [0, 1, 2**33]))
        return [
            (*position, "orders", *self._one_each(TIMESTAMPS), None, self._value())
            for position in log_positions
        ]

    def _value(self) -> bytes | None:
        order_id, product_id, quantity, amount, order_timestamp = self._order(
            self._random.choice(ORDER_IDS)
        )
        fields = {
            "order_id": order_id,
            "product_id": product_id,
            "quantity": quantity,
            "total_amount": float(amount),
            "order_timestamp": order_timestamp and to_epoch_micros(order_timestamp),
        }
        row = {name: self._as_written(value) for name, value in fields.items()}
        source = {
            name: self._as_written(self._random.randint(-1, 5))
            for name in ("lsn", "ts_ms")
        }
        op, before, after = self._one_each(
            [*"ccccccurdC", 5, None], [row, None], [row] * 9 + [None]
        )
        payload = {"before": before, "after": after, "source": source, "op": op}
        value = json.dumps({"payload": payload}).encode()
        return self._random.choice(
            [value] * 30 + [None, b"", b"[]", value[:-1], b"\xff" + value]
        )

    def _as_written(self, value):
        return self._random.choice(
            [value] * 20 + [str(value), None, 2.5, 2**64, [value]]
        )

    def product_stats(self) -> list:
        keys = self._most(product(PRODUCT_IDS, TIMESTAMPS))
        choose = self._random.choice
        return [
            (product_id, choose(AVERAGES), start, choose(NULLABLE_TIMESTAMPS))
            for product_id, start in keys
        ]

    def feature_requests(self) -> list:
        return self._numbered(
            [None, 500, *ORDER_IDS], [None, *PRODUCT_IDS], NULLABLE_TIMESTAMPS
        )

    def price_requests(self) -> list:
        return self._numbered(
            [None, *PRODUCT_IDS], NULLABLE_TIMESTAMPS, AVERAGES, HOURS
        )

    def training_baseline(self) -> list:
        return [
            self._one_each([None, *PRODUCT_IDS], AVERAGES, HOURS) for _ in range(150)
        ]

    def model_runs(self) -> list:
        def generate_entries(
            value_field: str, names: list, values: list
        ) -> list | None:
            entries = [
                dict(zip(("name", value_field), self._one_each(names, values)))
                for _ in range(3)
            ]
            return self._random.choice([None, [], entries, entries, [*entries, None]])

        experiments = ["pricing_model", "pricing_model ", ""]
        return [
            (
                f"{self._random.choice('aZé')}{n}",
                *self._one_each(
                    experiments, TEXTS, TIMESTAMPS, ["FINISHED", "FAILED", "finished"]
                ),
                generate_entries(
                    "setting", ["n_estimators", "max_depth", None], ["3", "03", None]
                ),
                generate_entries("score", ["accuracy", "Accuracy", None], AVERAGES),
                self._random.choice([None, f"/no/model/{n}"]),
            )
            for n in range(80)
        ]
