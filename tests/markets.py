"""Small test datasets. All quotes, files and messages are synthetic, including the invalid ones."""

import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan

from chainmood.schema import QUOTE_COLUMNS, QUOTE_SCHEMA

SKEWED_DATE = date(2020, 8, 19)
HEADER = ",".join(QUOTE_COLUMNS)

EDGE_CASE_SIZES = [
    *(
        None,
        "",
        " ",
        "7",
        " 14 x 6 ",
        "\t3x\t4",
        "3x4x5",
        "5xx",
        "-3x08",
        "+2x+2",
        "12 x",
        "x 9",
    ),
    *(
        "n/a",
        "12X4",
        "12×4",
        "１２x4",
        "2.5x4",
        "\x013x4",
        'a,"b"',
        "4\nx\r5",
        "back\\slash",
    ),
    *(
        "61000x72000",
        "9000000000x9000000000",
        "9223372036854775807",
        "99999999999999999999x0",
    ),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1.2.3",
        "\t5",
        "５",
        "+5.",
        "-.5e-3",
        "zz",
    ),
    *(
        "2021-02-30",
        "2021-2-3",
        "0000-01-01",
        "17/03/2021",
        "9223372036854775808",
        '"7"',
        "#",
    ),
]


def quote(day=date(2021, 3, 1), **overrides):
    """Build a quote with valid default values and optional field overrides."""
    defaults = {
        field.name: 1.0
        for field in QUOTE_SCHEMA
        if field.dataType.typeName() == "double"
    }
    return {
        **defaults,
        "quote_unixtime": 1_600_000_000,
        "quote_readtime": f"{day} 16:00",
        "quote_date": day,
        "expire_date": date(2024, 1, 19),
        "expire_unix": "1705698000",
        "c_ask": 3.0,
        "p_ask": 2.0,
        "c_size": "10x5",
        "p_size": "2x3",
        **overrides,
    }


def make_delivery(delivery_id, minute=0, day=date(2023, 2, 1), **overrides):
    sent_at = datetime(2023, 2, 1, 21, tzinfo=timezone.utc) + timedelta(minutes=minute)
    return {"delivery_id": delivery_id, "sent_at": sent_at, **quote(day, **overrides)}


def as_line(row, separator=","):
    return separator.join(
        "" if row[name] is None else str(row[name]) for name in QUOTE_COLUMNS
    )


def numbered(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _random_quote(rng, day):
    stress = random.Random(day.toordinal()).random()
    row = quote(day)
    row.update(
        {name: rng.uniform(0.01, 1) for name in row if isinstance(row[name], float)}
    )
    row.update(
        quote_unixtime=1_600_000_000 + rng.randrange(3),
        expire_date=day + timedelta(days=rng.choice([7, 400])),
        strike=float(rng.randrange(300, 306)),
        dte=rng.choice([0.0, 7.0, 7.5, 60.0, 61.0]),
        strike_distance_pct=rng.choice([0.0, 0.02, 0.05, 0.1, 0.3]),
        underlying_last=300
        - 40 * stress
        + (rng.randrange(4) if day == SKEWED_DATE else 0),
        c_ask=row["c_bid"] * (1 + stress * rng.uniform(0.5, 1)),
        c_volume=float(rng.randrange(1, 90)),
        p_volume=float(rng.randrange(int(30 + 120 * stress))),
        c_size=f"{rng.randrange(1, 900)} x {rng.randrange(1, 900)}",
        p_size=f"{rng.randrange(1, 900)}x{rng.randrange(1, 1200)}",
    )
    if rng.random() < 0.2:
        row[rng.choice(["c_size", "p_size"])] = rng.choice(EDGE_CASE_SIZES)
    if rng.random() < 0.4:
        name = rng.choice(QUOTE_COLUMNS)
        edge_values = (
            [None, nan, inf, -inf, -1.0, 0.0]
            if isinstance(row[name], float)
            else [None]
        )
        row[name] = rng.choice(edge_values)
    return row


def _edge_case_quotes(rng):
    days = [
        date(2019, 12, 2) + timedelta(days=17 * step)
        for step in range(68)
        if step % 20 > 2
    ]
    rows = [
        _random_quote(rng, day) for day in days for _ in range(rng.randrange(3, 12))
    ]
    rows += [_random_quote(rng, SKEWED_DATE) for _ in range(len(rows) // 4)] * 2
    overrides_by_date = {
        date(2020, 1, 1): {"c_volume": 0.0},
        date(2020, 12, 31): {"c_bid": 0.0, "c_ask": 0.0},
        date(2021, 1, 1): {"p_volume": None},
        date(2021, 12, 31): {"c_vega": nan},
        date(2022, 1, 1): {"underlying_last": 0.0},
        date(2022, 12, 31): {"underlying_last": None},
        date(2019, 11, 1): {"c_size": "n/a"},
    }
    for day, overrides in overrides_by_date.items():
        rows += [{**_random_quote(rng, day), **overrides} for _ in range(4)]
    rng.shuffle(rows)
    return rows


def edge_case_files():
    """Return edge-case vendor files as a mapping of file name to lines."""
    rng = random.Random(2)
    lines = []
    for row in _edge_case_quotes(rng):
        if rng.random() < 0.2:
            row[rng.choice(QUOTE_COLUMNS)] = rng.choice(EDGE_CASE_FIELDS)
        line = (
            as_line(row, rng.choice([",", ", ", " ,  "]))
            .replace("\n", "")
            .replace("\r", "")
        )
        lines.append(
            rng.choices([line, line[:70], f"{line},{'note ' * 900}"], [30, 1, 1])[0]
        )
    return {
        "plain.csv": [
            HEADER,
            *lines[:300],
            "",
            "   ",
            "transfer resumed",
            HEADER,
            ",,,",
        ],
        "upper case+1.csv": [HEADER.upper().replace(",", ", "), *lines[300:450]],
        "renamed%20.csv": [HEADER.replace("strike,", "price,"), *lines[450:550]],
        "sent-again.csv": [HEADER + ",", *lines[450:550]],
        "no_header.csv": lines[550:],
        "only_header.csv": [HEADER],
    }


def _edge_case_deliveries(rng, history):
    new_days = [date(2023, 2, 1) + timedelta(days=5 * step) for step in range(9)]
    rows = [_random_quote(rng, rng.choice(new_days)) for _ in range(150)]
    for existing in rng.sample([row for row in history if row["quote_date"]], 60):
        key = {"expire_date": existing["expire_date"], "strike": existing["strike"]}
        rows.append({**_random_quote(rng, existing["quote_date"]), **key})
    rows += [quote(date(2023, 4, 3), c_volume=0.0), quote(date(2021, 1, 1))]
    ids = rng.sample(range(-500, 500), len(rows))
    messages = [
        {**make_delivery(delivery_id, minute=rng.randrange(12) * 7001), **row}
        for delivery_id, row in zip(ids, rows)
    ]
    messages += rng.sample(messages, 15) + [messages[3]] * 100
    rng.shuffle(messages)
    return messages


def _edge_case_phase_ranges():
    ranges = [
        (30, "desk", "Slide", date(2020, 2, 1), date(2021, 6, 30)),
        (10, "desk", "slide", SKEWED_DATE, SKEWED_DATE),
        (20, "desk", "Détente", date(2021, 3, 1), None),
        (5, "desk", "Backwards", date(2021, 9, 1), date(2021, 2, 1)),
        (40, "cycle", "Easing", None, date(2020, 5, 29)),
        (50, "cycle", "Other", date(2021, 1, 1), date(2021, 5, 1)),
        (60, "cycle", "Easing", date(2022, 1, 1), date(2022, 3, 1)),
        (70, "archive", "Old", date(2016, 3, 1), date(2017, 2, 28)),
        (80, "always", "All", None, None),
    ]
    columns = ("range_id", "calendar_name", "phase_name", "first_date", "last_date")
    return [dict(zip(columns, row)) for row in ranges]


def edge_case_market():
    """Build a skewed dataset with every kind of data quality issue.

    A third of the quotes share one date, and a third of the feed is duplicates of one message.
    """
    rng = random.Random(1)
    quotes = _edge_case_quotes(rng)
    return {
        "option_quotes": quotes,
        "quote_lines": numbered(edge_case_files()),
        "quote_deliveries": _edge_case_deliveries(rng, quotes),
        "phase_ranges": _edge_case_phase_ranges(),
    }


def constant_market():
    """Build a dataset with constant values and null call sizes, so every model is degenerate."""
    days = [date(2020, 3, 2), date(2020, 3, 3), date(2021, 3, 1), date(2022, 3, 1)]
    quotes = [
        quote(day, c_size=None)
        for index, day in enumerate(days)
        for _ in range(index + 1)
    ]
    return {
        "option_quotes": quotes,
        "quote_lines": numbered({"flat.csv": [HEADER, *map(as_line, quotes)]}),
        "quote_deliveries": [make_delivery(1)],
        "phase_ranges": _edge_case_phase_ranges(),
    }
