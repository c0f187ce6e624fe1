"""Small input tables covering edge cases. All content, including the malformed lines, is synthetic test data."""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from bidloom.sources.deliveries import HEADER
from tests.helpers import START_TIME, write_table

NAN = float("nan")
PUBLISHERS = [
    "",
    "nan",
    "Pub",
    "pub ",
    "é",
    "é",
    "～",
    "🧭",
    'a, "b"',
    "ex1",
    None,
    *(f"p{n}" for n in range(12)),
]

REQUEST = {
    "request_id": "q",
    "campaign_id": "c1",
    "ad_id": "a1",
    "user_id": "u",
    "publisher_id": "hot",
    "exchange_id": "ex1",
    "device_type": "mobile",
    "os_family": "ios",
    "country": "US",
    "time_of_day": "14:30",
    "floor_price": 0.25,
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    auction_log = _make_auction_log(rng)
    tables = {
        "auction_log": auction_log,
        "served_auctions": _make_serving_log(rng),
        "experiment_log": _make_experiment_log(rng),
        "auction_csv_lines": _make_csv_lines(rng, auction_log),
        "bid_requests": _make_messages(rng),
        "experiments": [
            (1, "even", "s", "request_id", 0.5, 1, 5),
            (2, None, "größe", "user_id", 0.3, 3, 6),
            (3, "no ratio", "s", "user_id", NAN, 2, 1),
            (4, "unknown bidder", "t", "User_ID", 0.5, 99, 8),
            (5, "all treated", "", "request_id", 1.0, 1, 4),
            (6, "none treated", "u", "request_id", 0.0, 7, 1),
            (7, "no traffic", "v", "request_id", 0.01, 1, 9),
        ],
        "bid_strategies": [
            (1, "Static", 1.5, None, None, None, None),
            (2, "Static", NAN, None, None, None, None),
            (3, "CTR-Based", None, None, None, None, None),
            (4, "CTR-Based", None, 2.0, 0.0, None, None),
            (5, "Value-Based", None, None, None, NAN, None),
            (6, "Value-Based", None, None, None, 0.005, 0.5),
            (7, "static", 9.0, None, None, None, None),
            (8, "CTR-Based", None, 0.7, -0.1, None, None),
            *(
                (strategy_id, "Static", strategy_id / 8, None, None, None, None)
                for strategy_id in range(9, 18)
            ),
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))
    return output_dir


def _random_price(rng: random.Random, *edge_values: float):
    return (
        rng.choice([None, NAN, 0.0, 1.5, *edge_values])
        if rng.random() < 0.3
        else rng.uniform(0.05, 4)
    )


def _random_flag(rng: random.Random, probability: float):
    return None if rng.random() < 0.08 else int(rng.random() < probability)


def _random_auction(rng: random.Random, request_id: str) -> dict:
    day = rng.choice([0, 1, 3, 4, 6, 7, 9, 10])
    return {
        "request_id": request_id,
        "timestamp": START_TIME
        + timedelta(
            days=day, hours=rng.choice([0, 12, 23]), microseconds=rng.choice([0, 0, 1])
        ),
        "user_id": rng.choice(
            [
                None,
                "",
                "nan",
                "bot",
                "bot",
                f"u{rng.randrange(60)}",
                f"u{rng.randrange(60)}",
            ]
        ),
        "ad_id": rng.choice([None, "", "unknown", "a1", f"a{day}"]),
        "campaign_id": rng.choice(
            [None, "unknown", "c1", "c1", "C1", f"c{rng.randrange(9)}"]
        ),
        "publisher_id": "hot" if rng.random() < 0.4 else rng.choice(PUBLISHERS),
        "exchange_id": rng.choice([None, "ex1", "ex2", "ex1" if day < 9 else "new"]),
        "device_type": rng.choice([None, "", "nan", "mobile", "mobile", "Mobile"]),
        "os": rng.choice([None, "ios", "android"]) if day < 4 else None,
        "country": "US" if day > 7 else None,
        "hour_of_day": rng.choice([None, -1, 0, 5, 6, 11, 12, 17, 18, 23, 24]),
        "day_of_week": rng.choice([None, *range(8)]) if day != 9 else None,
        "floor_price": _random_price(rng, -1e-6),
        "bid_price": _random_price(rng, -0.25, 6.0),
        "actual_click": _random_flag(rng, 0.3),
        "conversion": _random_flag(rng, 0.2),
        "cost": _random_price(rng, -1e-5, -2.0),
        "revenue": _random_price(rng, 40.0),
        "fraud_flag": _random_flag(rng, 0.1),
    }


def _make_auction_log(rng: random.Random) -> list[dict]:
    rows = [_random_auction(rng, f"r{i}") for i in range(400)]
    # A third of all rows are duplicates of one auction, and they straddle the 70% chronological split point.
    duplicate_row = {
        **_random_auction(rng, "repeated"),
        "timestamp": START_TIME + timedelta(days=6, hours=12),
        "fraud_flag": 0,
    }
    only_row_of_day = {
        **_random_auction(rng, "alone"),
        "timestamp": START_TIME + timedelta(days=13),
        "publisher_id": None,
    }
    unlabelled_row = {
        **_random_auction(rng, "blank"),
        "publisher_id": "unlabelled",
        "actual_click": None,
        "fraud_flag": 0,
    }
    return [
        *rows,
        *rng.sample(rows, 20),
        *[duplicate_row] * 200,
        only_row_of_day,
        unlabelled_row,
    ]


def _make_serving_log(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(300):
        row = _random_auction(rng, f"s{i}")
        model = rng.choice(
            ["fine", "fine", "coarse", "flat", "no clicks", "all clicks"]
        )
        coarse_ctr = rng.choice(
            [None, NAN, -0.1, 0.0, 0.06, 0.1, 0.3, 0.5, 0.7, 1.0, 1.2]
        )
        row["served_ctr"] = {"coarse": coarse_ctr, "flat": 0.06}.get(
            model, rng.random() ** 2
        )
        row["actual_click"] = {"no clicks": 0, "all clicks": 1}.get(
            model, row["actual_click"]
        )
        rows.append(
            {
                **row,
                "model": model,
                "publisher_id": "stranger" if i % 25 == 0 else row["publisher_id"],
            }
        )
    # A campaign whose only auction has a negative price and no predicted CTR to base a bid on.
    rows.append(
        {
            **rows[0],
            "request_id": "paid",
            "campaign_id": "paid",
            "served_ctr": None,
            "bid_price": -1.0,
        }
    )
    return [*rows, *[rows[1]] * 40]


def _make_experiment_log(rng: random.Random) -> list[dict]:
    def make_row(experiment_id: int, variant: str | None, **overrides) -> dict:
        base_row = {
            **_random_auction(rng, f"e{rng.random()}"),
            "won": _random_flag(rng, 0.7 if variant == "Treatment" else 0.3),
        }
        return {
            **base_row,
            "experiment_id": experiment_id,
            "variant": variant,
            **overrides,
        }

    mixed_variants = [
        make_row(
            1,
            rng.choice(["Control", "Treatment"] * 3 + ["control", "Treatment ", None]),
        )
        for _ in range(200)
    ]
    base_costs = [("Control", 1), ("Treatment", 2)] * 20
    unprofitable = [
        make_row(2, arm, revenue=0.0, cost=base_cost + rng.random())
        for arm, base_cost in base_costs
    ]
    zero_variance = [
        make_row(3, arm, revenue=1.0, cost=cost, won=1)
        for arm, cost in [("Control", 0.5), ("Treatment", 0.25)] * 3
    ]
    small_samples = [
        make_row(4, "Control"),
        make_row(4, "Treatment"),
        make_row(4, "Treatment"),
        make_row(5, "Treatment"),
        make_row(99, "Control"),
    ]
    control_only = [make_row(6, "Control", cost=1.0, revenue=3.0) for _ in range(3)]
    return [
        *mixed_variants,
        *mixed_variants[:10],
        *unprofitable,
        *zero_variance,
        *small_samples,
        *control_only,
    ]


def format_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def _make_csv_lines(rng: random.Random, auction_log: list[dict]) -> list[tuple]:
    def make_line() -> str:
        row = _random_auction(
            rng,
            rng.choice(
                [rng.choice(auction_log)["request_id"], f"new{rng.randrange(30)}"]
            ),
        )
        invalid_fields = [
            {"timestamp": "2025-06-31 00:00:00"},
            {"request_id": "NULL"},
            {"cost": "1,35"},
            {"conversion": "7.5"},
        ]
        valid_line = format_csv_line(
            row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        return rng.choice(
            [valid_line] * 12
            + [
                "",
                HEADER,
                valid_line + ",",
                '"' + valid_line,
                *(format_csv_line({**row, **field}) for field in invalid_fields),
            ]
        )

    headers = [HEADER] * 4 + [
        HEADER.replace(",os,", ",os_family,"),
        HEADER + ",x,,x",
        "",
        None,
    ]
    lines = [
        (f"file{file_index}.csv", date(2025, 6, 1 + file_index % 3), line_no, text)
        for file_index, header in enumerate(headers)
        for line_no, text in enumerate(
            [header, *(make_line() for _ in range(40 if header == HEADER else 3))], 1
        )
        if text is not None
    ]
    lines.append(("only_header.csv", date(2025, 6, 5), 1, HEADER))
    return [
        (line_id, *fields)
        for line_id, fields in enumerate(rng.sample(lines, len(lines)))
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    def make_payload() -> str | None:
        request = {
            **REQUEST,
            "publisher_id": rng.choice([*PUBLISHERS, "stranger", "unlabelled"]),
        }
        request["floor_price"] = rng.choice(
            [0, 0.25, 0.9, 3, "0.5", -1e-6, -1, "open", True]
        )
        time_fields = [
            {},
            {"hour_of_day": 14.0, "day_of_week": "6"},
            {"hour_of_day": -3},
            {"day_of_week": 1.5},
        ]
        request |= rng.choice(time_fields)
        request |= rng.choice(
            [{}, {}, {"ext": {"floor_price": None}}, {"ad_id": ""}, {"ad_id": 7}]
        )
        payload = json.dumps(
            request, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        malformed = [
            None,
            "",
            payload[:-1],
            f"[{payload}]",
            payload + payload,
            payload.replace("os_family", "os"),
        ]
        return rng.choice([payload] * 20 + malformed)

    return [(i, START_TIME + timedelta(seconds=i), make_payload()) for i in range(200)]
