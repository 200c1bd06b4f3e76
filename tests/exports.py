"""Generate small test exports. All IDs, locations, comments and corrupt values are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.schema import (
    CUSTOMERS,
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
    Kind,
    infer_field_kind,
)

TIME = pa.timestamp("us")
TEXT = pa.string()
WHOLE = pa.int64()
INBOX_COLUMNS = {
    "file_id": WHOLE,
    "file_name": TEXT,
    "landed_at": TIME,
    "file_text": TEXT,
}
LOAD_LOG_COLUMNS = {
    "write_no": WHOLE,
    "table_name": TEXT,
    "last_loaded_at": TIME,
    "rows_last_loaded": WHOLE,
    "load_type": TEXT,
    "run_number": WHOLE,
}

# Arrival times at, just before and just after the queries' history and payment-matching cutoffs.
CUTOFF_DATES = [
    "1965-03-01",
    "2023-01-01",
    "2023-05-02",
    "2023-07-01",
    "2023-07-08",
    "2023-10-01",
    "2024-04-01",
    "2024-04-02",
]
ARRIVAL_TIMES = [
    datetime.fromisoformat(day) + timedelta(microseconds=offset)
    for day in CUTOFF_DATES
    for offset in (-1, 0, 1)
]
BUSY_DAYS = [
    datetime(2022, 6, 20),
    datetime(2023, 4, 25),
    datetime(2023, 6, 25),
    datetime(2023, 9, 20),
]
STATUSES = ["delivered", "delivered", "shipped", "canceled", "unavailable", "Canceled"]
MISSING_VALUES = [None, None, "", "NA", "null", "#N/A N/A", "-1.#IND"]
PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE} ", "\n", "\r\n", "\x85"]
CORRUPT_VALUES = {
    Kind.ID: [" ", "\N{IDEOGRAPHIC SPACE}", " NA", "nobody", "\x1fo1"],
    Kind.TEXT: [
        *(" ", "NA ", 'say ""hi"", \\', "#x\r"),
        *("\N{PACKAGE}" * 300, "x" * 254 + " y", "\N{FULLWIDTH TILDE}", "\x00"),
    ],
    Kind.TIME: [
        "2023-02-30",
        "2023-1-5",
        "2023-05-01 24:00:00",
        "2023-05-01 10:00",
        "1677-12-31",
        "2262-01-01",
        "now",
    ],
    Kind.MONEY: [
        "12,90",
        "1e3",
        ".5",
        "5.",
        "-0.005",
        "-7.5",
        "2.675",
        "1" * 16,
        "123456789012.345",
        "Infinity",
        "0",
    ],
    Kind.WHOLE: [
        "1.5",
        "1e1",
        "-0",
        "-3",
        "1" * 16,
        "\N{ARABIC-INDIC DIGIT THREE}",
        " ",
        "x",
    ],
    Kind.REAL: ["1e1", "-0.0", "0", "190.5", "1d", "north"],
}


def write_export(
    output_dir: Path,
    rows_by_entity: Mapping[Entity, Sequence[Sequence]],
    inbox=(),
    load_log=(),
) -> str:
    """Write all ten tables, empty by default. Rows without metadata get their position and an early arrival time."""
    output_dir.mkdir(exist_ok=True)
    for entity in ENTITIES:
        write_raw(
            output_dir / f"{entity.raw_table}.parquet",
            entity,
            rows_by_entity.get(entity, ()),
        )
    _write(output_dir / "inbox_files.parquet", INBOX_COLUMNS, inbox)
    _write(output_dir / "load_log.parquet", LOAD_LOG_COLUMNS, load_log)
    return str(output_dir)


def write_raw(path: Path, entity: Entity, rows: Sequence[Sequence]) -> None:
    """Write raw rows to Parquet. Each row has the entity's fields, optionally followed by `line_no`, then `landed_at`."""
    columns = {
        **dict.fromkeys(entity.fields, TEXT),
        "line_no": WHOLE,
        "landed_at": TIME,
    }
    raw_rows = [
        (*row, *(line_no, datetime(2022, 1, 1))[len(row) - len(entity.fields) :])
        for line_no, row in enumerate(rows, start=1)
    ]
    _write(path, columns, raw_rows)


def write_dirty_export(output_dir: Path, seed: int = 1) -> str:
    """Write an export with duplicate keys, frequent data quality issues of every kind, and out-of-order arrivals."""
    rng = random.Random(seed)
    base_rows = _generate_base_rows(rng)
    rows_by_entity = {
        entity: _simulate_raw_rows(rng, entity, base_rows[entity])
        for entity in ENTITIES
    }
    table_names = [entity.staging_table for entity in ENTITIES[1:]] + [
        "STG_ORDERS",
        "",
        "a/b=c",
        "\N{PACKAGE}",
    ]
    load_log = [
        (
            write_no,
            rng.choice(table_names),
            rng.choice(ARRIVAL_TIMES),
            rng.randrange(400),
            "full",
            rng.randrange(4),
        )
        for write_no in rng.sample(range(100), 40)
    ]
    return write_export(
        output_dir, rows_by_entity, _generate_inbox_files(rng, rows_by_entity), load_log
    )


def _generate_base_rows(rng: random.Random) -> dict[Entity, list[tuple]]:
    def random_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.randrange(cardinality)}"

    def random_timestamp(
        max_days: int = 0, base_time: datetime | None = None
    ) -> datetime:
        start = base_time or rng.choice(BUSY_DAYS)
        return start + timedelta(
            days=rng.randint(-1, max_days or 20), hours=rng.choice([0, 0, 9, 23])
        )

    def random_amount() -> str:
        return rng.choice(["10.00", "0.01", f"{rng.uniform(1, 200):.2f}"])

    def random_address() -> tuple:
        city = rng.choice(
            [
                "são zé",
                "SÃO ZÉ",
                "sao ze",
                "sa\N{COMBINING TILDE}o ze",
                "sao  ze",
                "brisa",
            ]
        )
        return random_id("", 24), city, rng.choice(["AA", "AA", "BB", "aa"])

    def make_order() -> tuple:
        purchased_at = random_timestamp()
        status = rng.choice(STATUSES)
        return (
            random_id("o", 150),
            random_id("c", 70),
            status,
            purchased_at,
            purchased_at,
            random_timestamp(20, purchased_at),
            random_timestamp(20, purchased_at).date(),
        )

    def make_item(order_id: str, item_no: int) -> tuple:
        return (
            order_id,
            item_no,
            random_id("p", rng.choice([8, 120])),
            random_id("s", 20),
            random_timestamp(),
            random_amount(),
            random_amount(),
        )

    def make_geolocation() -> tuple:
        zip_prefix = rng.randrange(22)
        lat, lng = [(-23, -46), (-23.4, -46.5), (12, 179.9), (12, -179.9), (89.8, 30)][
            zip_prefix % 5
        ]
        outlier_offset = rng.choice([0, 0, 0, 0, 1.5])
        lat_jitter = rng.randrange(3) / 100
        lng_jitter = rng.randrange(3) / 100
        return (
            zip_prefix,
            f"{lat - outlier_offset - zip_prefix / 50 + lat_jitter:.2f}",
            f"{lng + lng_jitter:.2f}",
        )

    def make_review() -> tuple:
        ids = (random_id("r", 150), random_id("o", 160))
        score = rng.randint(1, 5)
        comment = rng.choice(["bom bom", "Ruim!", 'um, "dois"\ntres\\'])
        return (
            *ids,
            score,
            comment,
            rng.choice([random_timestamp()] * 9 + ["2033-01-01"]),
            random_timestamp(),
        )

    bulk_order_items = [
        (
            f"o{order_no}",
            10 + item_no,
            f"p{product_no}",
            random_id("s", 20),
            random_timestamp(),
            random_amount(),
            random_amount(),
        )
        for order_no in range(4)
        for item_no, product_no in enumerate(rng.sample(range(150), 110))
    ]
    return {
        ORDERS: [make_order() for _ in range(280)],
        ITEMS: [make_item(random_id("o", 160), rng.randint(1, 4)) for _ in range(400)]
        + bulk_order_items,
        PAYMENTS: [
            (
                random_id("o", 160),
                rng.randint(1, 2),
                rng.choice(["card", "Card", "voucher"]),
                rng.randrange(9),
                random_amount(),
            )
            for _ in range(200)
        ],
        REVIEWS: [make_review() for _ in range(200)],
        CUSTOMERS: [
            (random_id("c", 80), random_id("u", 70), *random_address())
            for _ in range(160)
        ],
        PRODUCTS: [
            (random_id("p", 120), random_id("kind ", 6), rng.randint(1, 5000))
            for _ in range(200)
        ],
        SELLERS: [(random_id("s", 22), *random_address()) for _ in range(50)],
        GEOLOCATION: [make_geolocation() for _ in range(300)],
    }


def _simulate_raw_rows(
    rng: random.Random, entity: Entity, rows: list[tuple]
) -> list[tuple]:
    duplicate_rows = rng.sample(rows, len(rows) // 6)
    fuzzed_rows = [
        tuple(
            _fuzz_value(rng, infer_field_kind(field), str(value))
            for field, value in zip(entity.fields, row)
        )
        for row in rows + duplicate_rows
    ]
    fuzzed_rows += [
        tuple(rng.choice(MISSING_VALUES) for _ in entity.fields) for _ in range(3)
    ]
    line_numbers = rng.sample(range(-5, 3 * len(fuzzed_rows)), len(fuzzed_rows))
    raw_rows = [
        (*row, line_no, rng.choice(ARRIVAL_TIMES))
        for row, line_no in zip(fuzzed_rows, line_numbers)
    ]
    return raw_rows + rng.sample(raw_rows, len(raw_rows) // 10)


def _fuzz_value(rng: random.Random, kind: Kind, text: str) -> str | None:
    alternate_formats = {
        Kind.TIME: text.replace(" ", "T"),
        Kind.WHOLE: f"0{text}.00",
        Kind.MONEY: f"+{text}4",
        Kind.REAL: f"{text}0",
    }
    padded = rng.choice(PADDING) + text + rng.choice(PADDING)
    choices = [
        text,
        alternate_formats.get(kind, text.upper()),
        padded,
        rng.choice(MISSING_VALUES),
        rng.choice(CORRUPT_VALUES[kind]),
    ]
    return rng.choices(choices, weights=[80, 6, 5, 4, 5])[0]


def _generate_inbox_files(
    rng: random.Random, rows_by_entity: Mapping[Entity, list[tuple]]
) -> list[tuple]:
    files = []
    for entity in [ITEMS, REVIEWS] * 10:
        field_indices = rng.choices(range(len(entity.fields)), k=7)
        field_names = [entity.fields[index] for index in field_indices]
        header = [
            rng.choice([name] * 4 + [f" {name.upper()}", "Paid Amount", "payment_type"])
            for name in field_names
        ]
        sampled_rows = rng.sample(rows_by_entity[entity], rng.randrange(12))
        records = [
            [row[index] for index in field_indices][: rng.choice([7, 7, 3])]
            for row in sampled_rows
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r", "\n\n"])
        ).writerows([header, *records])
        files.append(
            (
                f"{entity.name}_{len(files)}.csv",
                rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue(),
            )
        )
    csv_fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r",
        "price",
        "1",
        " ",
        "\N{BYTE ORDER MARK}",
    ]
    for _ in range(200):
        file_name = rng.choice(
            [
                "order_items_x.csv",
                "order_reviews_x.csv",
                "other.csv",
                "order_items_x.CSV",
            ]
        )
        files.append(
            (file_name, "".join(rng.choices(csv_fragments, k=rng.randrange(8))))
        )
    return [
        (file_id, name, rng.choice(ARRIVAL_TIMES), text)
        for file_id, (name, text) in enumerate(files)
    ]


def _write(
    path: Path, columns: Mapping[str, pa.DataType], rows: Sequence[Sequence]
) -> None:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)
