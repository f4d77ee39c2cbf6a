"""Near-duplicate document detection with SimHash (Charikar, 2002).

A fingerprint bit is set if it is set in more than half of the text's word shingle hashes. Documents
within a small Hamming distance share an edge, and connected components form the groups. Fingerprints
are deduplicated before the search, so exact copies add nothing to its cost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from priceloom.llm.hamming_join import find_hamming_edges
from priceloom.llm.texts import WHITESPACE, TextBuffer, map_texts, lengths_to_offsets
from priceloom.operators.components import connected_components
from priceloom.operators.salting import join_lookup
from priceloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each shingle, including duplicates,
    contributes the XXH64 of its space-joined words. A text shorter than a shingle is treated as one
    shingle. Null text or text without words has fingerprint zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, and is null only if all its
    ids are null. Other columns of `docs` are ignored.
    """
    rows = _with_group_representatives(
        docs, F.col("doc_id"), shingle_words, max_distance
    )
    return rows.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each group, with its columns unchanged.

    Null ids sort last. Ties on id are broken by a hash of the text, and exact duplicates are
    reduced to one row.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", F.xxhash64("text")
    )
    is_representative = F.bool_and(F.col("key") == F.col("leader")).alias("leads")
    by_key = _with_group_representatives(
        docs, row_key, shingle_words, max_distance
    ).groupBy("key")
    duplicate_keys = by_key.agg(is_representative, F.count("*").alias("rows")).filter(
        "NOT leads OR rows > 1"
    )

    rows = docs.select(row_key.alias("key"), F.struct("*").alias("doc"))
    flagged = join_lookup(
        rows, duplicate_keys.drop("rows"), ["key"], F.spark_partition_id(), "left"
    )
    canonical_doc = F.min_by("doc", F.col("doc").cast("string")).alias("doc")
    deduplicated = flagged.filter("leads").groupBy("key").agg(canonical_doc)
    return (
        flagged.filter(F.isnull("leads"))
        .drop("leads")
        .union(deduplicated)
        .select("doc.*")
    )


def _with_group_representatives(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the smallest key in its group)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = materialize(docs.select(key.alias("key"), fingerprint))
    fingerprint_groups = rows.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("rows")
    )
    fingerprint_groups = materialize(fingerprint_groups)

    edges = find_hamming_edges(fingerprint_groups.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        fingerprint_groups.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "key",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("key").alias("leader"))
    lookup = join_lookup(members, representatives, ["component"], "fingerprint").drop(
        "key", "component"
    )
    joined = join_lookup(rows, lookup, ["fingerprint"], "key", "left")
    return joined.select(
        "key", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def _compute_fingerprints(texts: TextBuffer, shingle_words: int) -> pa.Array:
    words = texts.words(WHITESPACE)
    byte_mask = words.inside.copy()
    byte_mask[words.ends] = True
    packed = np.frombuffer(words.data, np.uint8)[byte_mask]
    word_offsets = lengths_to_offsets(words.lengths + 1)
    packed[word_offsets[1:] - 1] = ord(" ")
    normalised = packed.tobytes()

    text_indices, first_words, lengths = words.windows(shingle_words)
    shingles = zip(
        word_offsets[first_words].data, (word_offsets[first_words + lengths] - 1).data
    )
    hashes = (
        xxh64_intdigest(normalised[start:end], HASH_SEED) for start, end in shingles
    )
    hashes = np.fromiter(hashes, np.uint64, len(first_words))

    nonempty_indices, starts, counts = np.unique(
        text_indices, return_index=True, return_counts=True
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[nonempty_indices] |= (2 * bit_counts > counts).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
