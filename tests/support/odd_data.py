"""A synthetic edge-case dataset: ties, nulls, boundary values, malformed text and a hot account.

Values are drawn from small pools so that duplicate timestamps, amounts and order IDs are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tallylake.schemas import EXPORT_COLUMN_TYPES, NUMERIC_COLUMN_TYPES
from tests.support.builders import (
    CSV_HEADER,
    format_broker_time,
    make_csv_line,
    make_export_file,
    make_sheet_row,
    make_trade,
)

ACCOUNTS = [1] * 20 + [*range(2, 26), -7]
DAYS = [
    *(date(2025, 12, 29) + timedelta(days) for days in range(9)),
    *(date(2026, 9, 20) + timedelta(days) for days in range(0, 110, 3)),
    # Daylight saving time transitions in New York.
    date(2026, 3, 8),
    date(2026, 11, 1),
    date(1900, 1, 1),
    date(2000, 2, 29),
    date(2028, 12, 31),
    date(2099, 12, 31),
]
SECONDS_INTO_DAY = [0, 5400, 7200, 9000, 9000.001, 9900, 10800.5, 12600.501, 86399.999]
HOLDING_SECONDS = [
    -3600,
    -0.18,
    0,
    0.18,
    900,
    1800,
    3600,
    3600.001,
    86400,
    86400.001,
    400000,
]
INVALID_TIMESTAMPS = [
    "",
    "NaT",
    "2026-03-02 09:00:00",
    "31/04/2026 09:00:00",
    "29/02/1900 09:00:00",
    "02/03/2026 24:00:00",
    "02/03/2026 09:00:00.1234",
    "02/03/2026 09:00:00\n",
    " 02/03/2026 09:00:00",
    "02/03/2026 ٠٩:00:00",
]
PNL_VALUES = [
    None,
    "0",
    "5",
    "4.9999",
    "10",
    "-10",
    "-10",
    "-20",
    "0.0001",
    "-2.5",
    "125",
    "-77.7777",
]
BALANCES = [
    None,
    "0",
    "-1000",
    "800",
    "900",
    "900.0001",
    "1000",
    "1000",
    "1100",
    "1250.5",
]
SYMBOLS = [None, "", "ABCUSD", "ABCUSD", "abcusd", " ABCUSD", "ＡＢＣ", "𝔸BC"]
DIRECTIONS = [None, "Buy", "Buy", "Sell", "Sell", " Buy ", "Sell\t", "sell"]
LOAD_TIMES = [
    datetime(2026, 1, 1),
    datetime(2026, 9, 30, 23, 59, 59, 999999),
    datetime(2026, 11, 1),
    datetime(2026, 11, 1),
    datetime(2026, 12, 1),
    datetime(2027, 1, 2),
]
NUMERIC_STRINGS = [
    *[
        "",
        "  ",
        " 7 ",
        "+3",
        "-0",
        "1.00005",
        "-1.000005",
        "0" * 45 + "1",
        "1." + "3" * 45,
    ],
    *["999999.99994", "999999.99995", "9999999.999995", "1" + "0" * 45, "-10000000000"],
    *["n/a", "1e3", ".5", "5.", "\t1", "−1", "１", "1 2"],
]
CSV_COMMENTS = ["", '""', '"a,""b"""', "c:\\x", '""""', 'a"b', '"a', '"a" ', "a,b"]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    history = _random_trade_history(rng)
    return {
        "bronze_trades": history,
        "export_files": [_random_export_file(rng, file_id) for file_id in range(30)],
        "export_rows": [
            _random_sheet_row(rng, row_id, history) for row_id in range(700)
        ],
        "csv_exports": _random_csv_files(rng, history),
        "accounts": [
            _random_account(rng, account_id)
            for account_id in [*range(1, 25), 30, 31, 60]
        ],
        "report_views": [_random_view(rng, view_id) for view_id in range(90)],
        "account_grants": [_random_grant(rng) for _ in range(70)] + [{"viewer_id": 99}],
    }


def _random_time_string(rng: Random, time: datetime) -> str | None:
    unpadded = f"{time.day}/{time.month}/{time.year} {time.hour}:{time:%M:%S}"
    variants = [
        format_broker_time(time),
        unpadded,
        f"{unpadded}.5",
        None,
        rng.choice(INVALID_TIMESTAMPS),
    ]
    return rng.choices(variants, weights=[80, 7, 3, 5, 5])[0]


def _random_trade(rng: Random, trade_id: int) -> dict:
    choice = rng.choice
    opened_at = datetime.fromordinal(choice(DAYS).toordinal()) + timedelta(
        0, choice(SECONDS_INTO_DAY)
    )
    return make_trade(
        trade_id,
        account_id=choice(ACCOUNTS),
        order_id=choice(
            [f"T{rng.randrange(900)}"] * 12 + ["T0"] * 6 + [None, " ", "t1"]
        ),
        symbol=choice(SYMBOLS),
        opening_direction=choice(DIRECTIONS),
        closing_direction=choice(DIRECTIONS),
        opening_time_raw=_random_time_string(rng, opened_at),
        closing_time_raw=_random_time_string(
            rng, opened_at + timedelta(0, choice(HOLDING_SECONDS))
        ),
        closing_price=choice([None, "1.4", "-9999999.99999"]),
        closing_volume_usd=choice([None, "0", "-500", "500", "1000"]),
        swap=choice([None, "0", "-0.01", "-0.0101"]),
        net_pnl=choice(PNL_VALUES),
        balance=choice(BALANCES),
        channel=choice([None, "Web", "Bot"]),
        label=choice([None, "a"]),
        comment=choice([None, "a"]),
        loaded_at=choice(LOAD_TIMES),
        source_file=choice(["a.xlsx", "b.xlsx"]),
    )


def _random_trade_history(rng: Random) -> list[dict]:
    rows = [_random_trade(rng, 0) for _ in range(1500)]
    rows += rng.choices(rows, k=60)
    for day in range(1, 23):
        timestamps = {
            "opening_time_raw": f"{day}/10/2026 10:00:00",
            "closing_time_raw": None,
        }
        extreme_amounts = {
            "net_pnl": "-99999999.9999",
            "balance": f"{'-' * (day % 2)}9999999999.9999",
        }
        rows += [
            make_trade(0, account_id=30, symbol="STEADY", net_pnl="0.1", **timestamps),
            make_trade(0, account_id=31, **extreme_amounts, **timestamps),
            make_trade(0, account_id=32, net_pnl=None, balance=None, **timestamps),
            make_trade(0, account_id=33, opening_time_raw=None),
            make_trade(0, account_id=34, opening_time_raw="nan"),
            make_trade(0, account_id=35, net_pnl="0", balance="0", **timestamps),
        ]
    ids = rng.sample(range(-50, 5000), len(rows))
    return [row | {"id": trade_id} for row, trade_id in zip(rows, ids, strict=True)]


def _random_export_file(rng: Random, file_id: int) -> dict:
    arrived_at = datetime(2027, 1, rng.randint(4, 7))
    return make_export_file(
        file_id, account_id=rng.choice([*ACCOUNTS, 70]), arrived_at=arrived_at
    )


def _random_export_cells(rng: Random, history: list[dict]) -> dict:
    existing_trade = rng.choice(history)
    cells = {name: existing_trade[name] for name in EXPORT_COLUMN_TYPES}
    if rng.random() < 0.5:
        cells["order_id"] = rng.choice(
            [f"N{rng.randrange(120)}"] * 6 + ["N0", "N0 ", ""]
        )
    if rng.random() < 0.5:
        cells[rng.choice(list(NUMERIC_COLUMN_TYPES))] = rng.choice(NUMERIC_STRINGS)
    return cells


def _random_sheet_row(rng: Random, row_id: int, history: list[dict]) -> dict:
    sheet_name = rng.choice(["Records"] * 8 + ["Positions", "records"])
    cells = _random_export_cells(rng, history)
    return make_sheet_row(row_id, rng.randrange(2, 33), sheet_name=sheet_name, **cells)


def _random_csv_files(rng: Random, history: list[dict]) -> list[dict]:
    def random_line() -> str:
        comment = rng.choice(CSV_COMMENTS)
        text = make_csv_line(
            **_random_export_cells(rng, history) | {"comment": comment}
        )
        return rng.choice([text] * 12 + ["", " ", "Total", text[:40]])

    def random_content() -> str:
        header = rng.choice([CSV_HEADER] * 3 + [f'\ufeff"a,b"{"," * 20}', "a,b", ""])
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(
            [header, *(random_line() for _ in range(30))]
        ) + rng.choice([line_ending, ""])

    contents = [
        None,
        "",
        "\ufeff",
        "\n",
        CSV_HEADER,
        *(random_content() for _ in range(25)),
    ]
    return [
        _random_export_file(rng, file_id) | {"content": text}
        for file_id, text in enumerate(contents)
    ]


def _random_account(rng: Random, account_id: int) -> dict:
    deposit = rng.choice(["1000"] * 12 + ["2000", "3000", "0.0001", "0", None])
    desk_id = rng.choice([None, 1, 1, 2, 3])
    return {"account_id": account_id, "desk_id": desk_id, "initial_deposit": deposit}


def _random_view(rng: Random, view_id: int) -> dict:
    def random_filter(values: list) -> list | None:
        return rng.choice([None, None, [], rng.choices([None, *values], k=4)])

    return {
        "view_id": view_id,
        "account_id": rng.choice([*ACCOUNTS[12:], *range(30, 37), *range(30, 37)]),
        "date_from": rng.choice([None, None, rng.choice(DAYS)]),
        "date_to": rng.choice([None, None, rng.choice(DAYS)]),
        "symbols": random_filter(SYMBOLS),
        "trade_types": random_filter(["Scalp", "Intra-Day", "Swing", "swing"]),
        "directions": random_filter(DIRECTIONS),
    }


def _random_grant(rng: Random) -> dict:
    return {
        "viewer_id": rng.randrange(15),
        "account_id": rng.choice([None] * 10 + [*ACCOUNTS[15:], 34, 60, 61]),
        "desk_id": rng.choice([None] * 8 + [1, 2, 3, 4]),
    }
