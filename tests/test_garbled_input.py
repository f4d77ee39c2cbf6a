"""Fuzz tests comparing the parsers with Python's standard library on mutated synthetic input."""

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from random import Random

from pyspark.sql import functions as F

from priceloom.functions.cleaning import amount
from priceloom.ingest.files import split_records, with_file_outcome
from priceloom.ingest.pages import ANY_OBJECT_SCHEMA, with_items
from priceloom.ingest.records import with_record
from priceloom.schemas import SEARCH_ITEM
from tests.builders import create_df_from_tuples

JSON_FRAGMENTS = [
    *'{}[]",: \n\\1',
    "",
    "",
    "{}",
    "[]",
    "null",
    '"a"',
    "],",
    "},",
    '"x":',
]


def mutate_strings(
    originals: list[str], fragments: list[str], count: int = 20_000
) -> list[str]:
    """Return the originals plus copies with a few short substrings replaced by `fragments`."""
    rng, texts = Random(4), set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            text = (
                text[:start] + rng.choice(fragments) + text[start + rng.randint(0, 4) :]
            )
        texts.add(text)
    return sorted(texts)


def mutate_json_types(value, rng: Random):
    """Return a valid JSON value with random nodes replaced by values of unexpected types."""
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", "text", 5, True, [], {}, [[]], [value], {"inner": value}]
        )
    if isinstance(value, dict):
        return {key: mutate_json_types(child, rng) for key, child in value.items()}
    return (
        [mutate_json_types(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def generate_fuzzed_json(value) -> list[str]:
    rng = Random(6)
    type_mutations = {json.dumps(mutate_json_types(value, rng)) for _ in range(3000)}
    return sorted(
        type_mutations.union(mutate_strings([json.dumps(value)], JSON_FRAGMENTS))
    )


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_amount_parsing_matches_python_decimal(spark):
    def parse_expected_amount(text):
        try:
            rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return rounded if abs(rounded) < 10**15 else None

    originals = [
        "19.995",
        "-1.5e3",
        "0.004e-2",
        "999999999999999.995",
        "12345678901234567890e-5",
    ]
    texts = mutate_strings(originals, [*"0159.eE+- d,", "", "000"])
    texts_df = create_df_from_tuples(
        spark, "text string", [(text,) for text in texts]
    ).repartition(4)
    actual = dict(texts_df.select("text", amount(F.col("text"))).collect())
    assert [text for text in texts if actual[text] != parse_expected_amount(text)] == []


def test_record_parsing_matches_python_json(spark):
    texts = generate_fuzzed_json({"other": [{"a": 1}], "item_id": "id", "price": "1"})
    raw_df = create_df_from_tuples(
        spark, "raw_json string", [(text,) for text in texts]
    )
    for text, item_id in (
        with_record(raw_df).select("raw_json", "record.item_id").collect()
    ):
        expected_id = (
            try_parse_json(text).get("item_id")
            if isinstance(try_parse_json(text), dict)
            else None
        )
        is_string_or_null = expected_id is None or isinstance(expected_id, str)
        assert (
            item_id if is_string_or_null else try_parse_json(item_id)
        ) == expected_id, text


def test_extract_file_parsing_matches_python_json(spark):
    texts = generate_fuzzed_json([{"item_id": "a", "b": [1]}, {}, {"c": None}])
    files_df = with_file_outcome(
        create_df_from_tuples(
            spark, "number int, file_text string", [*enumerate(texts)]
        )
    )
    records_by_file = {
        row.number: [] for row in files_df.filter("outcome != 'broken'").collect()
    }
    for row in (
        split_records(files_df.filter("outcome = 'ok'")).orderBy("record_no").collect()
    ):
        records_by_file[row.number].append(json.loads(row.raw_json))

    for file_index, text in enumerate(texts):
        parsed = try_parse_json(text)
        is_object_array = isinstance(parsed, list) and all(
            isinstance(element, dict) for element in parsed
        )
        assert records_by_file.get(file_index) == (
            parsed if is_object_array else None
        ), text


def test_page_parsing_matches_python_json(spark):
    first_item = {
        "price": {"value": "1"},
        "shippingOptions": [{"shippingCost": {}}],
        "itemId": "a",
    }
    texts = generate_fuzzed_json(
        {"itemSummaries": [first_item, {"itemId": "b"}], "total": 2}
    )
    pages_df = create_df_from_tuples(
        spark, "text string", [(text,) for text in texts]
    ).withColumns({"response_body": F.col("text"), "http_status": F.lit(200)})
    item_counts = dict(
        with_items(pages_df, ANY_OBJECT_SCHEMA)
        .select("text", F.array_size("items"))
        .collect()
    )

    for text, item_ids in (
        with_items(pages_df, SEARCH_ITEM).select("text", "items.itemId").collect()
    ):
        if not isinstance(try_parse_json(text), dict):
            assert (item_counts[text], item_ids) == (None, None), text
            continue
        items = try_parse_json(text).get("itemSummaries")
        items = items if isinstance(items, list) else []
        assert item_counts[text] == len(item_ids) == len(items), text
        for item_id, item in zip(item_ids, items):
            expected_id = item.get("itemId") if isinstance(item, dict) else None
            assert (
                item_id == expected_id or try_parse_json(item_id) == expected_id
            ), text
