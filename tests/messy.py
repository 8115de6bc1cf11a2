"""Generate small random input tables of dirty but schema-valid data.

All data is synthetic, including the malformed strings. Amounts are multiples of 0.25, so floating-point
sums are exact in any order and many values fall exactly on a threshold.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from bursar.sources.schemas import POSITION_MEASURES, SCHEMAS, history_column
from tests.builders import at, with_sequential_ids

ASSETS = (
    "EUR",
    "USDT",
    "USDC",
    "usdt",
    "USDT ",
    "BTC",
    "ETH",
    "",
    'A, "old"',
    "B/V2",
    "Ω\r\nΩ",
    "𝔸",
    "ﬁ",
    "LATE",
)
ACCOUNTS = ("SI", "YIELD_FARM", "BANK", "CLIENT", "CLIENT_CUSTODY", "si", "")
MALFORMED_NUMBERS = (
    "n/a",
    "NaN",
    "Infinity",
    "12,5",
    "7.5d",
    "",
    " ",
    "0x1p3",
    "1e999",
    "1_0",
    "5\n",
    "\t5",
    "--",
    ".",
    "e5",
)
MALFORMED_DATES = (
    "2025-02-30 09:15:00",
    "2025-03-12 25:00:00",
    "2025-03-12 24:00:00",
    "2025-3-1",
    "2025-03-08 10:00",
    "",
)

# Epoch 40 falls in a daylight-saving gap, 60 is earlier than 50, and 80 has a null timestamp.
EPOCH_TIMES = {
    10: at(6, 22),
    20: at(7, 22),
    25: at(8, 0),
    30: at(8, 22),
    40: at(9, 2, 30),
    50: at(11, 22),
    60: at(11, 10),
    70: at(12, 22, 0, 7),
    80: None,
    90: at(13, 22),
}
EPOCH_PAIRS = (
    *(
        (20, 10),
        (25, 20),
        (30, 20),
        (30, 20),
        (40, 30),
        (50, 40),
        (60, 50),
        (50, 50),
        (55, 50),
    ),
    *((70, 55), (80, 70), (90, 80), (20, 10), (10, 90), (90, 10), (90, 70)),
)


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "positions": generator.positions(),
        "position_feed": generator.redelivered(
            with_sequential_ids("feed_id", [generator.feed_row() for _ in range(150)])
        ),
        "recon_runs": with_sequential_ids(
            "run_id",
            [
                {"epoch_t": current_epoch, "epoch_t_1": previous_epoch}
                for current_epoch, previous_epoch in EPOCH_PAIRS
            ],
        ),
        "corrections": with_sequential_ids(
            "correction_id", [generator.correction() for _ in range(60)]
        ),
        "ledger_mutations": with_sequential_ids(
            "mutation_id", [generator.movement() for _ in range(600)]
        ),
        "rfqs": with_sequential_ids("rfq_id", [generator.quote() for _ in range(400)]),
        "rfq_changes": generator.redelivered(
            with_sequential_ids(
                "change_id", [generator.quote_change() for _ in range(300)]
            )
        ),
        "reward_flows": generator.redelivered([generator.reward() for _ in range(120)]),
        "prices": [
            {"pair": f"{asset}/EUR", "price": generator.number_text()}
            for asset in ASSETS[1:]
        ],
        "price_ticks": generator.redelivered(
            with_sequential_ids("tick_id", [generator.tick() for _ in range(400)])
        ),
        "usdt_movements": with_sequential_ids(
            "seq", [generator.statement_line() for _ in range(300)]
        ),
        "diff_history": [
            generator.history_row(asset)
            for asset in (*ASSETS[:-2], "BTC", "RETIRED", None)
        ],
        "break_cases": with_sequential_ids(
            "case_id", [generator.break_case() for _ in range(200)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def pick(self, values: Sequence) -> object:
        return self.maybe(self.choice(values))

    def amount(self, low: int, high: int) -> float | None:
        if self.random() < 0.04:
            return self.choice((float("nan"), float("inf"), float("-inf")))
        return self.maybe(self.randint(low * 4, high * 4) / 4)

    def asset(self) -> str | None:
        return "USDT" if self.random() < 0.33 else self.pick(ASSETS)

    def moment(self) -> datetime:
        base_ts = self.choice(
            [snapshot_ts for snapshot_ts in EPOCH_TIMES.values() if snapshot_ts]
        )
        return base_ts + timedelta(
            seconds=self.choice(
                (0, 0, 0, -0.000001, 1, 60, 299, 300, 301, 4000, -40000)
            )
        )

    def number_text(self) -> str:
        value = self.randint(-40, 400) / 4
        return self.choice(
            (
                f"{value}",
                f"{value}",
                f" {value:+} ",
                f"{value:e}",
                "5.",
                ".5",
                self.choice(MALFORMED_NUMBERS),
            )
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def positions(self) -> list[dict]:
        rows = []
        for epoch, snapshot_ts in EPOCH_TIMES.items():
            for asset in (*ASSETS, None):
                if (asset == "LATE" and epoch < 30) or self.random() < 0.12:
                    continue
                price = (
                    self.choice((0.0, 1.0, 1.0, 2.0, 2.0, 4.0))
                    if asset == "EUR"
                    else self.amount(-2, 40)
                )
                for account in self.sample((*ACCOUNTS, None), 5):
                    rows.append(
                        self.position(
                            epoch,
                            snapshot_ts,
                            account,
                            asset,
                            8.0 if asset == "ETH" else price,
                        )
                    )
            if snapshot_ts and epoch in (20, 30, 90):
                hot_key_offsets = range(self.randint(70, 140))
                rows += [
                    self.position(
                        epoch,
                        snapshot_ts + timedelta(seconds=n),
                        "SI",
                        "BTC",
                        10.0 + n % 7,
                    )
                    for n in hot_key_offsets
                ]
        return self.redelivered(rows)

    def position(
        self,
        epoch: int,
        snapshot_ts: datetime | None,
        account: str,
        asset: str,
        price: float,
    ) -> dict:
        is_late = snapshot_ts and self.random() < 0.03
        is_repriced = self.random() < 0.03
        return {
            "epoch": epoch,
            "snapshot_ts": self.maybe(
                snapshot_ts + timedelta(seconds=90) if is_late else snapshot_ts
            ),
            "account": account,
            "asset": asset,
            **{measure: self.amount(-20, 150) for measure in POSITION_MEASURES},
            "price": self.amount(1, 40) if is_repriced else self.maybe(price),
        }

    def feed_row(self) -> dict:
        return {
            "epoch": self.pick((20, 30, 95)),
            "snapshot_ts": self.maybe(self.moment()),
            "account": self.pick(ACCOUNTS),
            "asset": self.asset(),
            **{
                measure: self.maybe(self.number_text()) for measure in POSITION_MEASURES
            },
        }

    def correction(self) -> dict:
        return {
            "epoch": self.pick((*EPOCH_TIMES, 55)),
            "asset": self.asset(),
            "difference_native": self.maybe(self.amount(-300, 300), 0.2),
            "comments": self.pick(("", "checked", " two\nlines ", None)),
        }

    def movement(self) -> dict:
        is_transfer = self.random() < 0.1
        wallet_id = self.randint(0, 50)
        return {
            "booked_at": self.maybe(self.moment()),
            "account": (
                self.maybe(f"W{wallet_id}") if is_transfer else self.pick(ACCOUNTS)
            ),
            "asset": self.asset(),
            "sub_type": (
                "TRANSFER"
                if is_transfer
                else self.pick(("TRADE", "FUNDING_FEE", "funding_fee", "REWARD"))
            ),
            "quantity": self.pick(
                ("1", "1", "2", "-2", "0.0000005", "-0.000000000001", "250", "-120.25")
            ),
            "rfq_id": self.maybe(self.randint(1, 420), 0.3),
            "counter_account": self.pick(
                (
                    f"W{wallet_id + 1}",
                    f"W{wallet_id + 1}",
                    f"W{wallet_id}",
                    self.choice(ACCOUNTS),
                )
            ),
        }

    def break_case(self) -> dict:
        period = {
            column: self.maybe(self.moment())
            for column in ("period_start", "period_end")
        }
        asset = self.asset()
        amounts = (self.amount(-5, 5), self.amount(-400, 400))
        return {"asset": asset, **period, "break_native": self.choice(amounts)}

    def quote(self) -> dict:
        accepted_at = self.moment()
        execution_delay = timedelta(
            seconds=self.choice((-5, 0, 2, 299.5, 300, 301, 7200, 200000))
        )
        return {
            "trader_id": self.maybe(self.randint(1, 40)),
            "base_asset": (
                self.asset() if self.random() < 0.8 else f"RARE{self.randint(1, 20)}"
            ),
            "side": self.pick(("BUY", "BUY", "BUY", "SELL", "SELL", "SELL", "buy")),
            "quantity": self.choice((1.0, 2.0, self.amount(-1, 6))),
            "quote_quantity": self.choice((50.0, 100.0, self.amount(-5, 120))),
            "requested_at": self.maybe(
                accepted_at - timedelta(microseconds=self.randint(0, 10**7))
            ),
            "accepted_at": self.maybe(accepted_at, 0.15),
            "executed_at": self.maybe(accepted_at + execution_delay, 0.3),
        }

    def quote_change(self) -> dict:
        change = {
            "op": self.choice("IUUDd"),
            "changed_at": self.moment(),
            "rfq_id": self.randint(330, 450),
        }
        return (
            change
            if change["op"] == "D" and self.random() < 0.7
            else {**change, **self.quote()}
        )

    def reward(self) -> dict:
        amounts = {
            column: self.amount(0, 120)
            for column, data_type in SCHEMAS["reward_flows"].items()
            if data_type == "double"
        }
        return {
            "flow_date": self.maybe(date(2025, 3, self.randint(1, 16))),
            "asset": self.pick(ASSETS),
            **amounts,
        }

    def tick(self) -> dict:
        tick_at = self.moment()
        return {
            "pair": f"{self.asset()}/{self.choice(('EUR', 'EUR', 'EUR', 'USD', 'eur'))}",
            "price": self.amount(-2, 60),
            "tick_at": self.maybe(tick_at),
            "received_at": tick_at
            + timedelta(seconds=self.choice((-1, 0, 1, 300, 300.001, 90000))),
        }

    def statement_line(self) -> dict:
        timestamp = self.moment().replace(microsecond=0)
        date_strings = (
            f"{timestamp}",
            f"{timestamp}",
            f" {timestamp.isoformat()} ",
            f"{timestamp.date()}",
            self.choice(MALFORMED_DATES),
        )
        return {
            "date_text": self.pick(date_strings),
            "usdt": self.pick(("1", "+2.0", "5e-7", self.number_text())),
        }

    def history_row(self, asset: str | None) -> dict:
        days = [date(2025, 2, day) for day in range(28, 5, -1) if day % 9] + [
            date(2025, 3, 7),
            date(2025, 3, 11),
        ]
        is_constant = asset == "ETH"
        return {
            "asset": asset,
            **{history_column(day): 0.1 if is_constant else self.gap() for day in days},
        }

    def gap(self) -> float | None:
        return self.amount(-900, 900) if self.random() < 0.05 else self.amount(-3, 3)
