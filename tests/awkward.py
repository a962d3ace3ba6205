"""A small dataset that covers every input table with many edge cases.

All data here, including the malformed CSV and JSON, is synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pannier.settings import PREVIOUS_RUN, SERVED_RUN
from pannier.sources.export import HEADER_NAMES
from tests.helpers import add_rows

PRODUCTS = [
    *(
        "milk",
        "Milk",
        " milk ",
        "caf\u00e9",
        "cafe\u0301",
        "rye\u00a0bread",
        "rye  bread",
        "",
        " ",
        "007",
        "7",
        "10",
    ),
    *(
        '12" pizza',
        "salt, fine",
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "\U0001f9fa",
        "\uff57",
        "x" * 300,
    ),
]
BASKETS = ["", " b1", "B1", "\U0001f9fa", "\uff57", *(f"b{i}" for i in range(30))]
OWNERS = ["guest", "guest", "guest", "", "ann", "Ann", "bo", "cy"]
FEED_START = datetime(2024, 7, 1)
SERVED_SINCE = FEED_START + timedelta(hours=2)

HEADER = ",".join(HEADER_NAMES)
QUOTED_HEADER = ",".join(f'"{name}"' for name in HEADER_NAMES)
TIMES = [
    *(
        "2023-02-28T10:15:00Z",
        "2023-02-28 10:15:00",
        "2024-02-29T23:59:59.999999-00:30",
        "2024-03-10T02:30:00.5",
    ),
    *(
        "2023-01-01T00:00:00.1+23:59",
        "1500-03-01T00:00:00Z",
        "2023-02-29T10:15:00Z",
        "2023-02-28T24:00:00Z",
    ),
    *(
        "2023-02-28T10:15:60Z",
        "2023-02-28",
        "2023-02-28T10:15:00.1234567Z",
        " 2023-02-28T10:15:00Z",
        "1677579300",
    ),
    *(
        "2023-02-28T10:15:00+0100",
        "0000-01-01T00:00:00Z",
        "2023-02-28t10:15:00z",
        '"2023-02-28T10:15:00Z\n"',
        '""',
    ),
]
EDGE_CASE_FILES = {
    "empty.csv": "",
    "empty too.csv": "",
    "only-mark.csv": "\ufeff",
    "_header+only%41.csv": HEADER,
    "a/b:[c]*\u00e9.csv": f"\ufeff\n\r\n{HEADER}\r\n\r\nb1,ann,milk,TRUE,,\r\nb1,ann,milk,yes,,",
    "lacking.csv": "product,selected\nmilk,true\nmilk\n",
    "padded-header.csv": f" {HEADER}\nb1,ann,milk,true,,\n",
    "quoted.csv": f'"no,te\n",,{QUOTED_HEADER}\nx,,"b1","ann","""",False,"",""\n,,b2,ann,"\n\n",,,\n',
    "counts.csv": f'{HEADER}\nb1,ann,milk,true,\nb1,ann,milk,true,,,\n \n""\n,,,,,\nb1,"",milk,true,never,\n',
    "times.csv": HEADER
    + "".join(
        f"\nb1,ann,milk,true,{time},\nb1,ann,milk, true,,{time}" for time in TIMES
    ),
}
EDGE_CASE_ANSWERS = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        "{}",
        '{"product_name": {}}',
        '{"product_name": ["milk"]}',
    ),
    '{"product_name": {"1": "milk"}, "score": {"1": 4',
    '{"product_name": {"1": "milk"}} and more',
    '{"product_name": {"1": "milk"}}, {"product_name": {"2": "7"}}',
    '{"product_name": {"1": "milk", "2": "milk", "3": 7, "4": null, "5": {"a": "b"}, "6": true, "7": "null"}}',
    '{"product_name": {"41.0": "milk", "4.5": "7", "x": "10", "": "", "9007199254740993": "007"},'
    ' "score": {"41.0": "4.2", "4.5": 3, "x": 3.0, "": null, "9007199254740993": -1e-3}}',
    '{"product_id": {"7": 41.0, "8": 4.5, "9": null}, "product_name": {"7": "a", "8": "b", "9": "c", "10": "d"},'
    ' "score": {"7": 1.5, "8": 1.5, "9": 1.5, "10": true}}',
    '{"product_id": {}, "product_name": {"7": "caf\\u00e9", "8": "\\ud83e\\uddfa"}, "score": 5}',
    ' {"product_id": null, "product_name": {"7": "two\\nlines"}, "score": {"7": 0.1}}\n',
]
EDGE_CASE_TRIALS = [
    (None, None),
    ({}, {}),
    (
        {"k": " 10 ", "learning_rate": "1E-3", "lambda_reg": "0.01"},
        {"RMSE": 0.25, "NDCG@10": 0.5, "NDCG10": 0.6},
    ),
    (
        {"k": "14.9", "learning_rate": ".001", "lambda_reg": "+1"},
        {"RMSE": 0.25, "rmse": 0.3, "Train (s)": None},
    ),
    (
        {"k": "auto", "learning_rate": "NaN", "lambda_reg": "0"},
        {"RMSE": 0.5, "(@)": 1.0},
    ),
    ({"k": "-5", "learning_rate": "1d", "lambda_reg": None}, {"RMSE": 0.5}),
    ({"k": "4", "learning_rate": "Infinity"}, {"RMSE": 0.75}),
    ({"k": "5"}, {"RMSE": math.nan}),
    ({"k": "5"}, {"RMSE": -math.inf}),
    ({"k": "5"}, {"RMSE": None, "rmse()": 0.0}),
    ({"k": "5"}, {"RMSE@": 0.0}),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for table, rows in generate_edge_case_tables(seed).items():
        add_rows(data_dir, table, rows)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    # Use few distinct timestamps to force ties. They fall on, or one microsecond from, the jobs' time boundaries.
    past_times = [
        None,
        datetime(1970, 1, 1),
        *_boundary_timestamps(
            [datetime(2023, 2, 15, 11, 18), datetime(2024, 3, 10, 2, 30)]
        ),
    ]
    past_times += _boundary_timestamps([datetime(2024, 2, 29), datetime(2024, 3, 1)])
    recent_times = _boundary_timestamps(
        [FEED_START + timedelta(minutes=30 * step) for step in range(10)]
    )

    full_catalogue_lines = [
        ("b0", "ann", product, True, None, None) for product in PRODUCTS
    ]
    train = (
        _generate_lines(rng, 260, BASKETS[:27], PRODUCTS, past_times)
        + full_catalogue_lines
    )
    train += [("single", "solo", "milk", None, None, None)]
    test = _generate_lines(rng, 60, BASKETS, [*PRODUCTS, "test only"], past_times)
    test += [
        ("b2", "stranger", product, True, None, None)
        for product in [*PRODUCTS, "test only", "gone"]
    ]
    arrival_times = _boundary_timestamps(
        [FEED_START + timedelta(days=day) for day in (1, 2, 3)]
    )
    feed = _generate_lines(
        rng,
        240,
        BASKETS[:9] + BASKETS[24:],
        [*PRODUCTS, "feed only"],
        [None, *recent_times],
    )
    feed += [
        ("fresh", "newcomer", "feed only", True, None, None),
        ("single", "ann", "milk", True, None, None),
    ]

    top_n_values = [None, None, 0, -1, 1, 3, 10, 2**31 - 1, -(2**31)]
    requested_baskets = [None, "unheard of", "k" * 500, *BASKETS[:9] * 4, *BASKETS]
    requests = [
        (
            rng.getrandbits(62),
            rng.choice(requested_baskets),
            rng.choice(top_n_values),
            rng.choice(recent_times),
        )
        for _ in range(200)
    ]
    answers = EDGE_CASE_ANSWERS + [_generate_answer(rng) for _ in range(60)]
    return {
        "basket_lines": train,
        "test_lines": test,
        "line_feed": [(*line, rng.choice(arrival_times)) for line in feed],
        "export_files": _generate_export_files(rng, past_times),
        "predict_requests": requests + requests[:40],
        "prediction_log": [
            (
                f"log{i}",
                rng.choice(past_times[1:]),
                rng.choice(BASKETS),
                rng.choice(top_n_values[2:]),
                answer,
            )
            for i, answer in enumerate(answers)
        ],
        "trial_results": _generate_trials(),
        **_generate_runs(rng),
    }


def _boundary_timestamps(boundaries: list[datetime]) -> list[datetime]:
    return [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 0, 1)
    ]


def _generate_lines(
    rng: random.Random, count: int, baskets: list, products: list, timestamps: list
) -> list[tuple]:
    column_values = (
        [None, *baskets],
        [None, *OWNERS],
        [None, *products],
        [None, True, False],
        timestamps,
        timestamps,
    )
    lines = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    # Add duplicates that differ from the original line in at most one column.
    for line in lines[: count // 2]:
        index = rng.choice([1, 3, 4, 5])
        lines.append(
            (*line[:index], rng.choice(column_values[index]), *line[index + 1 :])
        )
    rng.shuffle(lines)
    return lines


def _generate_export_files(rng: random.Random, timestamps: list) -> list[tuple]:
    files = dict(EDGE_CASE_FILES)
    for i, line_ending in enumerate(["\n", "\r\n", "\n"]):
        column_order, buffer = rng.sample(range(6), 6), io.StringIO()
        records = [
            HEADER_NAMES,
            *_generate_lines(rng, 50, BASKETS[:15], PRODUCTS, timestamps),
        ]
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [record[index] for index in column_order] for record in records
        )
        files[f"lines {{{i}}}%.csv"] = "\ufeff" * (i % 2) + buffer.getvalue()
    files["copy.csv"] = files["another copy.csv"] = files["times.csv"]
    return [(name, rng.choice(timestamps[2:]), text) for name, text in files.items()]


def _generate_answer(rng: random.Random) -> str:
    names = dict(zip(rng.sample(range(99), 6), rng.sample(PRODUCTS, 6)))
    return json.dumps(
        {
            "product_name": names,
            "score": {key: rng.randint(0, 3) / 10 for key in sorted(names)},
        }
    )


def _generate_trials() -> list[tuple]:
    end_times = {
        PREVIOUS_RUN: FEED_START + timedelta(hours=1),
        SERVED_RUN: SERVED_SINCE,
        "a run/with=odd%id": SERVED_SINCE,
    }
    trials = [
        (run_id, "monthly", "june", 3, FEED_START, end, {}, {"RMSE": 0.5})
        for run_id, end in end_times.items()
    ]
    for i, (params, metrics) in enumerate(EDGE_CASE_TRIALS):
        trials.append(
            (
                f"done{i}",
                "Monthly",
                "",
                20 - i,
                FEED_START,
                SERVED_SINCE,
                params,
                metrics,
            )
        )
        trials.append(
            (f"open{i}", "", "never ended", i, FEED_START, None, params, metrics)
        )
    return trials


def _generate_runs(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate model runs with unordered ids wider than 32 bits, cold-start baskets and products, and many tied scores."""
    tables = {
        name: []
        for name in (
            "basket_codes",
            "product_codes",
            "basket_factors",
            "product_factors",
        )
    }
    for run_id, k in ((SERVED_RUN, 5), (PREVIOUS_RUN, 7), ("a run/with=odd%id", 30)):
        for kind, values in (
            ("basket", [*BASKETS, "deleted"]),
            ("product", [*PRODUCTS, "gone"]),
        ):
            sampled_values = rng.sample(values, len(values) - 3)
            codes = rng.sample(range(2**40), len(sampled_values))
            tables[f"{kind}_codes"] += [
                (run_id, value, code) for value, code in zip(sampled_values, codes)
            ]
            vectors = [[0.0] * k] + [
                [rng.randint(-4, 4) / 4 for _ in range(k)]
                for _ in range(len(sampled_values) // 2)
            ]
            for code in codes[4:]:
                bias = [rng.choice([0.0, 0.0, 0.5])] if kind == "product" else []
                tables[f"{kind}_factors"].append(
                    (run_id, code, rng.choice(vectors), *bias)
                )
    return tables
