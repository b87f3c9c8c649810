"""Generate a small dataset that covers the edge cases allowed in the input.

All data is synthetic, including the deliberately malformed CSV text. Values are drawn from short
lists so that ties and duplicates are common, and one hot key accounts for a third of each table.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from marginbook.schemas import ORDER_ITEMS, ORDERS, SELLERS, STAGES, Table
from tests.builders import Row, make_csv_records, item, record

SELLER_NAMES = [
    *["North", "North", "NORTH", " north\t\n", "Décor", "Décor", "UNKNOWN_SELLER"],
    *["", " ", 'Oak, "Elm" & Co', "a\\b", "Дуб", "дуб", "🪑", "￿"],
]
# A synthetic 20,000-line key in which one line looks like a separate CSV record.
LONG_MULTILINE_KEY = (
    "x\n" * 15_000
    + "666,inner,2025-05-01T00:00:00,web,1,paid,2025-05-01T00:00:00,"
    + "\ny" * 5_000
)
KEYS = [
    "",
    " ",
    "k1 ",
    "K1",
    "NULL",
    "a,b",
    '"',
    'x\n"y"',
    "end\n",
    "cr\r",
    "a,\r\n,",
    "é",
    "é",
]
CHANNELS = ["web", "web", "web", "shop", "Web", "web ", "", "витрина"]
STATUSES = [*STAGES, "delivered", "cancelled", "cancelled", "Paid", "", "on_hold"]
SKUS = [
    "A-1",
    "A-2",
    "a-1",
    " b -3",
    "B-4",
    "-5",
    "NOHYPHEN",
    "",
    " -",
    "é-1",
    "ß-2",
    "🪑-1",
    "￿",
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "-0.05",
    "10",
    "10",
    "10",
    "12.50",
    "25",
    "-7",
    "100.01",
    "9999999999.99",
]

# Window boundaries, month ends, and times that DST makes nonexistent or ambiguous in New York.
TIMESTAMPS = [
    *["2024-11-03T01:30", "2025-01-31", "2025-03-03", "2025-03-09T02:30", "2025-04-01"],
    *[
        "2025-04-08",
        "2025-04-20T12:00",
        "2025-05-01",
        "2025-05-31",
        "2025-06-01",
        "2025-06-15",
    ],
    *["2025-06-23", "2025-06-30", "2025-07-01", "2026-02-01"],
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(microseconds=-1),
    timedelta(seconds=-1),
    timedelta(hours=5),
]
DELAYS = [
    *[
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(hours=1),
    ],
    *[
        timedelta(milliseconds=1999),
        timedelta(hours=72),
        timedelta(days=40),
        timedelta(days=-2),
    ],
]

BAD_TEXT = [
    "",
    "n/a",
    "NULL",
    " 1",
    "+1",
    "1.0",
    "1e3",
    "12,50",
    ".5",
    "5.",
    "٣",
    "9" * 19,
    "1\n",
]
BAD_TEXT += [
    "2025-02-30T00:00:00",
    "2025-05-01 00:00:00",
    "2025-05-01T00:00:00Z",
    "2025-05-01T24:00:00",
]
EDGE_CASE_NUMBERS = ["007", "-0", "0.005", "-0.005", "1.994999", "9999999999999999.995"]


def generate_edge_case_tables(seed: int = 0, size: int = 400) -> dict[str, list[Row]]:
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 0, -1, *rng.sample(range(1, 2**22), size - 4)]
    new_ids = list(range(2**30, 2**30 + size // 10))

    def sample_skewed(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp() -> datetime:
        return datetime.fromisoformat(rng.choice(TIMESTAMPS)) + rng.choice(TIME_OFFSETS)

    def generate_record(record_id: int, **columns: object) -> Row:
        date = sample_timestamp()
        return record(
            record_id,
            sample_skewed(KEYS + [f"k{n}" for n in range(size // 2)]),
            date,
            channel=rng.choice(CHANNELS),
            seller_id=sample_skewed([*range(len(SELLER_NAMES)), None, 99]),
            status=rng.choice(STATUSES),
            updated_at=rng.choice([date, sample_timestamp()]) + rng.choice(DELAYS),
            delivered_at=rng.choice(
                [None, None, sample_timestamp(), date + rng.choice(DELAYS)]
            ),
            **columns,
        )

    def generate_item(order_ids: list[int]) -> Row:
        qty = rng.choice([1, 1, 1, 2, 2, 3, 0, -1, 2**40])
        return item(
            sample_skewed(order_ids),
            sample_skewed(SKUS),
            qty,
            rng.choice(AMOUNTS),
            rng.choice(AMOUNTS),
        )

    sellers = [{"id": n, "name": name} for n, name in enumerate(SELLER_NAMES)]
    records = [record(ids[0], "standing order"), *map(generate_record, ids[1:])]
    simple_ids = ids[-size // 4 :]
    edge_case_ids = ids[: -size // 4]
    items = [generate_item([*edge_case_ids, 2**40]) for _ in range(4 * size)] + [
        *map(item, simple_ids)
    ]

    changes = []
    for change_id in range(size):
        existing = sample_skewed(records)
        incoming = generate_record(
            rng.choice([existing["id"]] * 3 + [rng.choice(new_ids)])
        )
        timestamp_tie = {**incoming, "updated_at": existing["updated_at"]}
        changes.append(
            {
                **rng.choice([incoming, incoming, timestamp_tie, existing]),
                "change_id": change_id - 9,
            }
        )

    return {
        "sellers": sellers,
        "order_records": records,
        "order_items": items + rng.choices(items[: 4 * size], k=size // 4),
        "order_updates": changes + rng.choices(changes, k=size // 4),
        "item_additions": [generate_item(ids + new_ids) for _ in range(size)],
        "seller_csv": _generate_delivery(rng, SELLERS, sellers),
        "order_csv": _generate_delivery(rng, ORDERS, records),
        "item_csv": _generate_delivery(rng, ORDER_ITEMS, items),
    }


def _generate_delivery(rng: random.Random, table: Table, rows: list[Row]) -> list[Row]:
    headers = {
        "plain.csv": table.columns,
        "_with space+100%.csv": table.columns[::-1],
        "sub/папка=1.csv": table.required,
        "unknown.csv": [*table.columns, "remark"],
        "repeated.csv": [*table.columns, table.columns[0]],
        "lacking.csv": table.columns[1:],
        "shouting.csv": [name.upper() for name in table.columns],
        "blank.csv": [],
    }
    lines_by_file = {
        file_name: [_format_csv_record(rng, header)]
        for file_name, header in headers.items()
    }
    for row in rows + rng.choices(rows, k=1 + len(rows) // 20):
        (file_name,) = rng.choices(list(headers), weights=[40, 40, 40, 1, 1, 1, 1, 1])
        fields = [_format_field(row.get(column)) for column in headers[file_name]]
        if fields and rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(
                BAD_TEXT + EDGE_CASE_NUMBERS
            )
        if rng.random() < 0.05:
            fields = rng.choice([[], fields[:-1], [*fields, ""]])
        lines_by_file[file_name].append(_format_csv_record(rng, fields))
    lines_by_file["only_header.csv"] = [",".join(table.columns)]
    return [
        row
        for file_name, lines in lines_by_file.items()
        for row in make_csv_records(
            file_name, lines, rng.choice([1, -5, 2**40]), rng.choice([1, 3000])
        )
    ]


def _format_field(value: int | str | Decimal | datetime | None) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    return "" if value is None else str(value)


def _format_csv_record(rng: random.Random, fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix(rng.choice(["\r\n", "\n"]))
