"""Test that the pipeline filters remove only the injected toxic, duplicate and contaminated rows."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from priceloom.sources.scratch import materialize
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.llm.corpora import (
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

CLEAN = range(300)
TOXIC = range(300, 400)
COPIES = range(400, 560)
CONTAMINATED = range(560, 570)


def write_corpus(spark, output_dir, documents, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(create_documents_df(spark, documents)),
        "labels": create_df_from_tuples(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df_from_tuples(
            spark, "item_id long, text string", benchmark_items
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = Random(1)
    benchmark_text = generate_random_text(rng, 30, 400)
    texts = [
        None,
        generate_random_text(rng, 4000, 400),
        *(generate_random_text(rng, 80, 400) for _ in CLEAN[2:]),
    ]
    # Use a made-up word as a placeholder for toxic language.
    texts += [
        f"{generate_random_text(rng, 40, 400)} snarkface {generate_random_text(rng, 40, 400)}"
        for _ in TOXIC
    ]
    texts += ["", texts[1] + " again", *(texts[2] for _ in COPIES[2:])]
    texts += [
        f"{generate_random_text(rng, 80, 400)} {benchmark_text}" for _ in CONTAMINATED
    ]
    langs = ("en", "de", None)
    sources = ("web", "web", "web", "books", None)
    rows = [
        (doc_id, text, langs[doc_id % 3], sources[doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(400) if doc_id % 4]
    return write_corpus(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_produces_expected_documents(spark, planted_dir):
    results = [spark.read.parquet(f"{planted_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], planted_dir)))
    assert all(result.schema == results[0].schema for result in results[:-1])

    _, non_toxic_ids, deduplicated_ids, clean_ids, mixed_ids, sharded_ids = (
        sorted(row.doc_id for row in result.collect()) for result in results
    )
    assert non_toxic_ids == [*CLEAN, *COPIES, *CONTAMINATED]
    assert deduplicated_ids == [*CLEAN, *CONTAMINATED]
    assert clean_ids == [*CLEAN]
    assert (
        set(mixed_ids) < set(clean_ids)
        and len(set(mixed_ids)) < len(mixed_ids)
        and sharded_ids == mixed_ids
    )

    final_rows = collect_sorted_rows(results[-1], "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, _, _ in final_rows)
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, planted_dir), "shard", "slot", "doc_id"
        )
        == final_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
