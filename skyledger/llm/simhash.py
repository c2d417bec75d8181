"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts have fingerprints close in Hamming distance."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges
from skyledger.llm.documents import (
    document_key,
    select_keyed_texts,
    make_sliced_udf,
    exclude_documents,
)
from skyledger.llm.pivot_search import find_close_pairs, build_pivot_table
from skyledger.llm.words import WordBatch
from skyledger.operators.components import connected_components
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Each 64-bit word packs eight one-byte bit counters, so hashes are summed in chunks small enough to avoid overflow.
_MAX_COUNT_PER_BYTE = 255
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in the document's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A fingerprint bit is set if
    it is set in more than half of the shingle hashes, so a tie gives 0. Only ASCII letters are lowercased. A text
    shorter than a shingle counts as one shingle; null or blank text has fingerprint 0 and is matched like any
    other. ``component_id`` is null only if every ID in the component is null. Duplicate rows produce duplicate
    results, and empty input produces empty output.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group, with all its columns. Exact duplicates of it are dropped too."""
    key_counts = (
        _assign_groups(documents, shingle_words, max_distance)
        .groupBy("key", "leader")
        .count()
    )
    duplicates = materialize(
        key_counts.where((F.col("key") != F.col("leader")) | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(documents, duplicates)
    duplicated_leaders = duplicates.where(F.col("key") == F.col("leader"))
    if duplicated_leaders.isEmpty():
        return unique_docs
    keyed_rows = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        keyed_rows.join(duplicated_leaders, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its group's representative.

    Fingerprints are deduplicated before the similarity search.
    """
    fingerprint = make_sliced_udf(
        partial(_compute_fingerprints, shingle_words), "BIGINT"
    )(F.col("text"))
    doc_fingerprints = materialize(
        select_keyed_texts(documents).select("key", fingerprint.alias("fingerprint"))
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            min_key.alias("first"), F.count("*").alias("copies")
        )
    )
    pairs = find_close_pairs(
        materialize(build_pivot_table(distinct_fingerprints)), max_distance
    )
    symmetric_edges = F.inline(
        F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
    )
    components = connected_components(
        materialize(pairs.select(symmetric_edges))
    ).withColumnRenamed("node", "fingerprint")
    # Filter out singletons: most documents have no duplicates and default to being their own leader.
    group_members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders = materialize(
        group_members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    )
    leader_lookup = skew_aware_join(
        group_members, leaders, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    with_leaders = skew_aware_join(
        doc_fingerprints,
        materialize(leader_lookup),
        ["fingerprint"],
        spread_by="key",
        how="left",
    )
    return with_leaders.withColumn("leader", F.coalesce("leader", "key"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordBatch.between_spaces(
        WordBatch.between_spaces(pc.ascii_lower(texts)).joined()
    )
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    last_word = (
        np.minimum(
            first_word + shingle_words, np.repeat(words.offsets[1:], shingle_counts)
        )
        - 1
    )
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    byte_ranges = zip(
        memoryview(words.starts[first_word]),
        memoryview(words.ends[last_word]),
        strict=True,
    )
    hashes = np.fromiter(
        (hash_fn(data[start:end], SEED) for start, end in byte_ranges),
        np.uint64,
        len(first_word),
    )
    majority_bits = (
        2 * _count_set_bits(hashes, lengths_to_offsets(shingle_counts))
        > shingle_counts[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each segment of ``hashes`` delimited by ``offsets``."""
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), _MAX_COUNT_PER_BYTE))
    counts = np.zeros((len(boundaries), 8, 8), np.int32)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, boundaries[:-1]
        )
        counts[1:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, 64).cumsum(axis=0)[np.searchsorted(boundaries, offsets)],
        axis=0,
    )
