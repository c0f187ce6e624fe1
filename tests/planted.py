"""A small synthetic log with feature-dependent clicks for fast training tests, plus reference metrics."""

import random
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
from tests.helpers import START_TIME, make_auction_rows, write_table


def make_planted_signal_rows() -> list[dict]:
    rng = random.Random(4)

    def make_row(index: int) -> dict:
        publisher = rng.choice(["hot", "hot", "p1", "p2", "", None])
        device = rng.choice(["mobile", "desktop"])
        click = int(
            rng.random()
            < 0.03 + 0.3 * (publisher == "p1") + 0.25 * (device == "mobile")
        )
        converted = int(click and rng.random() < 0.3)
        return {
            "timestamp": START_TIME + timedelta(minutes=index),
            "publisher_id": "late" if index > 1950 else publisher,
            "device_type": device,
            "ad_id": rng.choice([None, "a1", "a2"]),
            "hour_of_day": rng.choice([None, *range(24)]),
            "floor_price": rng.choice([None, float("nan"), 0.0, *[rng.random()] * 20]),
            "bid_price": rng.choice([None, *[rng.uniform(0.2, 3)] * 20]),
            "actual_click": None if index % 50 == 0 else click,
            "conversion": converted,
            "revenue": 30.0 * converted,
            "fraud_flag": int(index % 31 == 0),
        }

    rows = make_auction_rows(*map(make_row, range(2000)))
    return rows + rows[::40]


def write_planted_signal_tables(output_dir: Path, edge_case_dir: Path) -> Path:
    write_table(
        output_dir / "auction_log.parquet", "auction_log", make_planted_signal_rows()
    )
    for name in ("bid_requests", "auction_csv_lines"):
        shutil.copy(edge_case_dir / f"{name}.parquet", output_dir)
    return output_dir


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
