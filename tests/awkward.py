"""Generate a small edge-case dataset with nulls, ties, extremes, duplicates and malformed text.

All data is synthetic, including the corrupted documents.
"""

import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from priceloom import schemas
from tests.builders import (
    CATEGORIES,
    create_arrow_table,
    make_date,
    make_listing,
    make_timestamp,
)

ABSENT = object()

ITEM_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "～",
    "\U0001f600",
    *(f"id{n}" for n in range(70)),
]
CATEGORY_NAMES = [None, "", "gadgets", "Café", "House & Yard", *["Gadgets"] * 4]
CONDITIONS = [
    None,
    "",
    " ",
    "New",
    "New",
    "NEW",
    "Renewed",
    "Newly refurbished",
    "Unused",
    "Worn",
]
LOCATIONS = [None, "", "us", "US", "US", "DE"]
PRICES = "-3.50 0 0.01 0.02 9.50 10 10 10.50 19.99 20 21 90 99.99 100 5000".split()
PRICES += ["999999999999999.99"]
WORDS = "red Red lamp desk oak café CAFÉ 限定 x-1 mini".split()

AMOUNT_TEXTS = [
    *[
        "10.00",
        "10.00",
        "25",
        "149.99",
        " 14.5 ",
        "+8",
        ".75",
        "6.",
        "2e2",
        "1E-2",
        "-1",
    ],
    *["19.995", "-0.005", "99.994", "999999999999999.99", 0, 31.99, 7, 20.0],
    *[
        ABSENT,
        None,
        "",
        "N/A",
        "1,299.00",
        "7d",
        "0x1p4",
        "NaN",
        "1e30",
        "1e15",
        "\t5",
        "٥",
        True,
    ],
]
DATE_TEXTS = [
    *[
        "2026-01-18",
        "2026-01-19",
        "2026-01-20",
        "2026-01-21",
        "2026-03-01",
        "2025-11-30",
    ]
    * 4,
    *["2026-01-19T23:30:00-08:00", "2026-01-20 10", "2026-01-21T00:00:00.000Z"],
    *["0001-01-01", "1582-10-10", "9999-12-31", ABSENT, None, ""],
    *["2026-01", "2026-1-5", "2025-02-29", "2026-01-19T", " 2026-01-19", 20260119],
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "<html>busy</html>",
    "{'a': 1}",
    "{} {}",
]


def write_input_tables(
    output_dir: Path, only: list[str] | None = None, seed: int = 7
) -> str:
    """Write the six input tables. If `only` is given, tables not listed in it are empty."""
    rng = Random(seed)
    tables = {
        "categories": (schemas.CATEGORIES, CATEGORIES),
        "listings": (schemas.NUMBERED_LISTINGS, _generate_listings(rng)),
        "raw_listings": (schemas.RAW_LISTINGS, _generate_raw_rows(rng)),
        "extract_files": (schemas.EXTRACT_FILES, _generate_files(rng)),
        "response_pages": (schemas.RESPONSE_PAGES, _build_response_pages(rng)),
        "item_endings": (schemas.ITEM_ENDINGS, _generate_endings(Random(seed))),
    }
    for name, (schema, rows) in tables.items():
        output_rows = (
            rng.sample(rows, len(rows)) if only is None or name in only else []
        )
        pq.write_table(
            create_arrow_table(schema, output_rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_listings(rng: Random) -> list[dict]:
    choice = rng.choice
    titles = [None, "", " \t", *(_generate_title(rng) for _ in range(18))]
    days = [day for day in range(-6, 36) if day not in (3, 4, 17)]
    rows = [
        make_listing("steady", day, 50, listing_id=-1 - i)
        for i, day in enumerate(days[::5])
    ]
    for item_id in ITEM_IDS:
        start = rng.randrange(len(days))
        active_days = days[start : start + choice([1, 2, 4, 9, 40])]
        state = {}
        for day in rng.sample(active_days, max(1, len(active_days) * 3 // 4)):
            new_values = {
                "listing_title": choice(titles),
                "category": choice(CATEGORY_NAMES),
                "price": Decimal(choice(PRICES)),
                "shipping_cost": choice(
                    [None, Decimal(0), Decimal(0), Decimal("4.5"), Decimal(-1)]
                ),
                "total_price": choice([None, Decimal(10)]),
                "item_condition": choice(CONDITIONS),
                "seller_location": choice(LOCATIONS),
                "item_creation_date": choice(
                    [None, make_date(day + 1), make_date(day - 6), make_date(-350)]
                ),
                "price_bucket": choice([None, "Low", "Mid", "High", "high"]),
            }
            changed_fields = (
                new_values if not state else ["price", choice(list(new_values))]
            )
            state = state | {name: new_values[name] for name in changed_fields}
            key = {"item_id": item_id, "snapshot_date": make_date(day)}
            rows.append(
                {
                    **key,
                    **state,
                    "scraped_at": make_timestamp(day),
                    "listing_id": len(rows),
                }
            )
    return rows


def _generate_endings(rng: Random) -> list[dict]:
    return [
        {
            "ending_id": ending_id,
            "item_id": rng.choice([*ITEM_IDS, "never seen"]),
            "ended_date": make_date(rng.randrange(-8, 40)),
            "outcome": rng.choice(["sold", "sold", "sold", "Sold", "withdrawn", None]),
            "sold_price": rng.choice([None, *map(Decimal, PRICES)]),
        }
        for ending_id in range(-5, 200)
    ]


def _generate_title(rng: Random) -> str:
    return rng.choice([" ", "  ", "\n"]).join(rng.sample(WORDS, rng.randint(1, 8)))


def _generate_fields(rng: Random, **choices: list) -> dict:
    fields = [(name, rng.choice(values)) for name, values in choices.items()]
    rng.shuffle(fields)
    return {name: value for name, value in fields if value is not ABSENT}


def _generate_record(rng: Random) -> dict:
    return _generate_fields(
        rng,
        item_id=[ABSENT, None, *ITEM_IDS, *["id1"] * 40],
        listing_title=[
            ABSENT,
            None,
            "",
            'a "quoted"\nline \\ \U0001f600',
            _generate_title(rng),
        ],
        category=[ABSENT, *CATEGORY_NAMES],
        price=AMOUNT_TEXTS,
        currency=[ABSENT, None, "", " ", "USD", " usd ", "EUR"],
        shipping_cost=AMOUNT_TEXTS,
        condition=[ABSENT, *CONDITIONS],
        seller_location=LOCATIONS,
        item_creation_date=DATE_TEXTS,
        snapshot_date=DATE_TEXTS,
        scraped_at=[None, "2026-01-19T01:02:03.000004"],
        Price=[ABSENT, ABSENT, "1"],
        error=[ABSENT, ABSENT, {"nested": [1, None]}],
    )


def _generate_raw_rows(rng: Random) -> list[dict]:
    records = [_generate_record(rng) for _ in range(900)]
    json_rows = [
        (r.get("item_id"), json.dumps(r, ensure_ascii=rng.random() < 0.5))
        for r in records
    ]
    valid_json = json.dumps(
        {"item_id": "id2", "price": "1", "snapshot_date": "2026-01-19"}
    )
    malformed = [
        *MALFORMED_DOCUMENTS,
        "{}",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} and more",
    ]
    rows = json_rows + json_rows[:50] + [("id2", text) for text in malformed]
    return [
        {
            "raw_id": 3 * i - 5,
            "item_id": item_id,
            "raw_json": text,
            "scraped_at": make_timestamp(
                rng.choice([18, 19, 20, 25, 26]), rng.choice([0, 23])
            ),
        }
        for i, (item_id, text) in enumerate(rows)
    ]


def _generate_files(rng: Random) -> list[dict]:
    valid_texts = [
        json.dumps(
            [_generate_record(rng) for _ in range(size)], indent=2, ensure_ascii=False
        )
        for size in (1, 2, 5, 9, 120)
    ]
    edge_cases = [
        "[]",
        " [ ] ",
        "[{}]",
        "[1]",
        "[null]",
        "[[]]",
        '[{}, "{}"]',
        "[{}] x",
        "[{}][{}]",
        "{}",
    ]
    texts = [
        *valid_texts,
        *valid_texts[1:3] * 2,
        valid_texts[2][:-2],
        *edge_cases,
        *MALFORMED_DOCUMENTS,
    ]
    return [
        {
            "file_id": 7 - i,
            "loaded_at": make_timestamp(rng.randint(19, 23), 0),
            "file_text": text,
        }
        for i, text in enumerate(texts)
    ]


def _generate_item(rng: Random) -> dict | None:
    def make_shipping_option() -> dict:
        cost = _generate_fields(rng, value=["0.00", "2.99", 1.5, 0, "x", None, ABSENT])
        return _generate_fields(rng, shippingCost=[cost, cost, cost, None, ABSENT])

    price = _generate_fields(rng, value=AMOUNT_TEXTS, currency=["USD"])
    item = _generate_fields(
        rng,
        itemId=[ABSENT, None, 17, *ITEM_IDS[:20]],
        title=[ABSENT, None, _generate_title(rng)],
        price=[ABSENT, None, "12.00", *[price] * 20],
        condition=[ABSENT, *CONDITIONS],
        shippingOptions=[
            ABSENT,
            None,
            [],
            [None, make_shipping_option()],
            [make_shipping_option()],
            [make_shipping_option(), make_shipping_option()],
        ],
        itemLocation=[ABSENT, None, {}, {"country": "US"}],
        itemCreationDate=DATE_TEXTS,
        ItemId=[*[ABSENT] * 8, None, {"nested": [1]}],
    )
    return item if rng.random() < 0.98 else None


def _build_response_pages(rng: Random) -> list[dict]:
    def make_body(num_items: int) -> str:
        return json.dumps(
            {
                "total": 1,
                "itemSummaries": [_generate_item(rng) for _ in range(num_items)],
            }
        )

    def make_page(
        run_id: int, category_id: str, offset: int, status: int | None, body
    ) -> dict:
        fetched_at = rng.choice(
            [
                make_timestamp(19, 23, 59),
                make_timestamp(20, 0, 1),
                make_timestamp(67, 2, 30),
            ]
        )
        values = (run_id, category_id, offset, fetched_at, status, body)
        return dict(zip(schemas.RESPONSE_PAGES.names, values))

    no_results = [
        "{}",
        '{"itemSummaries": null}',
        '{"itemSummaries": {}}',
        make_body(0),
    ]
    faults = [
        (500, make_body(2)),
        (None, None),
        (200, make_body(2)[:-3]),
        (200, f"[{make_body(1)}]"),
    ]
    faults += [(200, body) for body in (*no_results, *MALFORMED_DOCUMENTS)]
    pages = [
        make_page(0, "20", offset, 200, make_body(190))
        for offset in range(0, 2400, 200)
    ]
    for run_id in range(1, 12):
        for category_id in ("10", "20", "30", "99"):
            for offset in rng.sample(
                [-200, 0, 100, 200, 400, 600, 2000], rng.randint(0, 5)
            ):
                is_fault = rng.random() < 0.35
                response = (
                    rng.choice(faults)
                    if is_fault
                    else (200, make_body(rng.randint(1, 6)))
                )
                pages.append(make_page(run_id, category_id, offset, *response))
    return pages + pages[::5] + pages[-1:] * 30
