"""Near-duplicate grouping by exact Jaccard similarity of word shingles.

1. Prune texts with too many exclusive shingles (found in no other text) to match anything. Counting
   a fixed range of shingle hashes rules out most texts at a quarter of the cost of a full count.
2. Sort the remaining distinct sets to colocate similar ones, and split them into size-bounded shards.
3. Build an inverted index per shard and probe it with DivideSkip, using both the shard's own members
   and *visitors*: sets from other shards that share one of their rarest shingles with a member.

Cross-shard probing takes two passes, so the cost of a large near-duplicate group is linear in its size.
The first probes with only the most representative set per rare shingle, which connects nearly all of
such a group. The second probes with the rest, but only in shards where they may match another component.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.batches import split_batches
from terrashelf.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    configure_arrow_batch_size,
    unpack_row,
    materialize_to_parquet,
    get_column_type,
    pack_row,
)
from terrashelf.llm.shard_search import (
    ShingleSet,
    cut_into_shards,
    link_shards,
    pair_shards,
)
from terrashelf.llm.shingles import min_overlap, compute_shingle_sets
from terrashelf.operators.graphs import connected_components
from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.ranking import top_n_per_group

WORDS_PER_SHINGLE = 5
JACCARD_THRESHOLD = 0.8
SHINGLES_PER_SHARD = 2**19

# The counted hash range covers this multiple of the exclusive shingles a set can have and still match.
_HASH_RANGE_SLACK_FACTOR = Fraction(3, 2)
# Shingling a text uses about 20 times its size in memory.
_BLOCK_BYTES = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = WORDS_PER_SHINGLE,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, n_shingles, component_id, component_size`` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``, treated
    as an exact decimal. ``component_id`` is the minimum ID in the row's connected component, and
    ``component_size`` is its row count. No link is missed; shingles are compared as 64-bit hashes.

    A text with fewer than ``words`` words forms one shingle. Null texts and texts without words have no
    shingles and match nothing. Every row is counted, including duplicates and rows with null IDs, but the
    minimum ID ignores nulls. Other columns are ignored. ``shard_shingles`` does not affect the result.
    """
    labelled = _assign_component_labels(
        select_keyed_texts(docs, id_col, text_col), words, threshold, shard_shingles
    )
    groups = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_aware_join(labelled, groups, "label").select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = WORDS_PER_SHINGLE,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each ``find_near_duplicate_groups`` component, with all its columns.

    Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID and text are deduplicated.
    """
    texts = select_keyed_texts(docs, id_col, text_col, pack_row())
    labelled = _assign_component_labels(
        texts.drop("row"), words, threshold, SHINGLES_PER_SHARD
    )
    canonical_keys = top_n_per_group(
        labelled, ["label"], [F.asc_nulls_last("doc_id"), *ROW_KEY], 1
    ).select(*ROW_KEY)
    canonical_rows = texts.select("row", *ROW_KEY).join(
        canonical_keys, ROW_KEY, "left_semi"
    )
    return unpack_row(top_n_per_group(canonical_rows, ROW_KEY, [F.lit(0)], 1), {})


def find_similar_pairs(
    docs: DataFrame,
    words: int = WORDS_PER_SHINGLE,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct sets that match under ``find_near_duplicate_groups``, and map rows to sets.

    Returns ``left_id, right_id, n_common, n_either`` and ``doc_id, representative_id``. A set is represented
    by the minimum ID of its rows, so exact duplicates produce no pairs; an empty set has no representative.
    The pair count is quadratic in the size of a near-duplicate group, which ``find_near_duplicate_groups`` avoids.
    """
    exact_threshold = _threshold_to_fraction(words, threshold)
    sets, members, cross_shard = _build_shingle_index(
        select_keyed_texts(docs, id_col, text_col),
        words,
        exact_threshold,
        shard_shingles,
    )
    members, cross_shard = (
        df.withColumn("label", F.col("set_no")) for df in (members, cross_shard)
    )
    colocated = _colocate_by_shard(
        members, members, _find_candidate_shards(cross_shard, exact_threshold)
    )
    pairs = colocated.mapInArrow(
        partial(pair_shards, threshold=exact_threshold),
        "src long, dst long, n_common long, n_either long",
    )
    endpoint_exprs = "least(src, dst) AS one", "greatest(src, dst) AS other"
    pairs = pairs.selectExpr(*endpoint_exprs, "n_common", "n_either").distinct()

    representatives = _select_set_representatives(sets)
    for side in ("one", "other"):
        pairs = skew_aware_join(
            pairs,
            representatives.selectExpr(
                f"set_no AS {side}", f"representative_id AS {side}_id"
            ),
            side,
        )
    sorted_ids = "array_sort(array(one_id, other_id))"
    links = pairs.selectExpr(
        f"{sorted_ids}[0] AS left_id",
        f"{sorted_ids}[1] AS right_id",
        "n_common",
        "n_either",
    )
    return links, skew_aware_join(
        sets.drop("set_no"), representatives, "digest"
    ).select("doc_id", "representative_id")


def _threshold_to_fraction(words: int, threshold: float) -> Fraction:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be positive, and the threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_shingle_index(
    texts: DataFrame, words: int, threshold: Fraction, shard_shingles: int
) -> tuple[DataFrame, ...]:
    """Materialize and return the per-row shingle sets, the shard members and their cross-shard shingles."""
    configure_arrow_batch_size(texts.sparkSession)
    sets = materialize_to_parquet(
        _build_shingle_sets(
            texts, _count_exclusive_shingles(texts, words, threshold), words, threshold
        )
    )
    members = materialize_to_parquet(
        _assign_shards(_find_shared_shingles(sets, threshold), shard_shingles)
    )
    return (
        sets,
        members,
        materialize_to_parquet(_find_cross_shard_shingles(members, threshold)),
    )


def _select_set_representatives(sets: DataFrame) -> DataFrame:
    """Return the minimum ``set_no`` and document ID per ``digest``, excluding empty sets."""
    aggregations = F.min("set_no").alias("set_no"), F.min("doc_id").alias(
        "representative_id"
    )
    return sets.where("n_shingles > 0").groupBy("digest").agg(*aggregations)


def _assign_component_labels(
    texts: DataFrame, words: int, threshold: float, shard_shingles: int
) -> DataFrame:
    """Return each row's ID, row key, ``n_shingles`` and a ``label`` unique to its connected component."""
    exact_threshold = _threshold_to_fraction(words, threshold)
    sets, members, cross_shard = _build_shingle_index(
        texts, words, exact_threshold, shard_shingles
    )
    leader_visits = cross_shard.select(F.col("leader").alias("set_no"), "shard")
    labels = _compute_component_labels(
        _search(
            members.withColumn("label", F.col("set_no")),
            leader_visits,
            exact_threshold,
            within=True,
        )
    )
    visits = materialize_to_parquet(
        _find_candidate_shards(_with_labels(cross_shard, labels), exact_threshold)
    )
    if not visits.isEmpty():
        second_pass_links = _search(
            _with_labels(members, labels), visits, exact_threshold, within=False
        )
        if not second_pass_links.isEmpty():
            labels = _compute_component_labels(second_pass_links.union(labels))

    labelled = skew_aware_join(
        sets,
        _with_labels(_select_set_representatives(sets), labels).select(
            "digest", "label"
        ),
        "digest",
    )
    return materialize_to_parquet(
        labelled.select(
            "doc_id",
            *ROW_KEY,
            "n_shingles",
            F.coalesce("label", "set_no").alias("label"),
        )
    )


def _count_exclusive_shingles(
    texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Count, per ``text_key``, the shingles within a fixed hash range that occur in no other text."""
    max_hash = (
        int(min(_HASH_RANGE_SLACK_FACTOR * (1 - threshold), 1) * (2**64 - 1)) - 2**63
    )

    def extract_shingles_in_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            in_range = [
                shingles[shingles <= max_hash]
                for shingles in compute_shingle_sets(block["text"], words)
            ]
            text_keys = np.repeat(
                block["text_key"].to_numpy(), [len(shingles) for shingles in in_range]
            )
            yield pa.record_batch(
                {"shingle": np.concatenate(in_range), "text_key": text_keys}
            )

    keyed = texts.select("text", F.xxhash64("text").alias("text_key"))
    by_shingle = keyed.mapInArrow(
        extract_shingles_in_range, "shingle long, text_key long"
    ).groupBy("shingle")
    exclusive = by_shingle.agg(
        F.min("text_key").alias("text_key"), F.max("text_key").alias("last")
    ).where("text_key = last")
    return materialize_to_parquet(
        exclusive.groupBy("text_key").agg(F.count("*").alias("own"))
    )


def _build_shingle_sets(
    texts: DataFrame, exclusive_counts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's ``set_no, n_shingles, digest`` and ``shingles`` (null if empty or too many are exclusive)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            shingle_sets = list(compute_shingle_sets(block["text"], words))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            is_candidate = (sizes > 0) & (
                sizes - block["own"].to_numpy() >= min_overlap(sizes, threshold)
            )
            result_cols = {
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "shingles": pa.array(
                    shingle_sets, pa.list_(pa.int64()), mask=~is_candidate
                ),
            }
            yield pa.record_batch(
                {name: block[name] for name in ("doc_id", *ROW_KEY)} | result_cols
            )

    with_counts = (
        texts.withColumn("text_key", F.xxhash64("text"))
        .join(exclusive_counts, "text_key", "left")
        .fillna(0, "own")
    )
    key_schema = (
        f"doc_id {get_column_type(texts, 'doc_id')}, row_hash long, text_hash int"
    )
    sets = with_counts.mapInArrow(
        shingle_batches,
        f"{key_schema}, n_shingles long, digest binary, shingles array<long>",
    )
    return sets.withColumn("set_no", F.monotonically_increasing_id())


def _find_shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_no, size, shared`` (sorted rarest first) for distinct sets with enough shared shingles to match."""
    distinct_sets = top_n_per_group(
        sets.where("shingles IS NOT NULL"), ["digest"], [F.col("set_no")], 1
    )
    distinct_sets = materialize_to_parquet(
        distinct_sets.select("set_no", F.col("n_shingles").alias("size"), "shingles")
    )
    postings = distinct_sets.select(
        "set_no", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    shared_postings = skew_aware_join(postings, frequencies, "shingle", "inner")
    shared = shared_postings.groupBy("set_no", "size").agg(rarest_first.alias("shared"))
    return materialize_to_parquet(
        shared.where(_meets_ratio(F.size("shared"), threshold, F.col("size")))
    )


def _assign_shards(sets: DataFrame, shard_shingles: int) -> DataFrame:
    """Add ``shard``. Similar sets tend to have the same min and max hash, so sorting by these colocates them."""
    sort_keys = [F.array_min("shared"), F.array_max("shared"), F.col("set_no")]
    shard_batches = partial(cut_into_shards, shard_shingles=shard_shingles)
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_sets.mapInArrow(
        shard_batches, "set_no long, size long, shared array<long>, shard long"
    )


def _find_cross_shard_shingles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Use prefix filtering to find shingles that may be the rarest one shared with a similar set in another shard.

    The overlap of two sets is bounded by ``reach``, the suffix length from their rarest common shingle.
    It must be enough for the larger set to match any set, and for the smaller one (``can_host``) to match
    a set of its own size. A shingle's ``leader`` is the ``can_host`` set with the highest ``reach / size``.
    """
    size = F.col("size")
    suffix_length = F.col("reach")
    prefix_length = (
        F.size("shared")
        - F.floor(size * threshold.numerator / threshold.denominator)
        + 1
    )
    prefix_shingles = F.posexplode(
        F.slice("shared", 1, prefix_length.cast("int"))
    ).alias("place", "shingle")
    exploded = members.select(
        "set_no", "shard", "size", F.size("shared").alias("listed"), prefix_shingles
    )
    probes = exploded.selectExpr("* EXCEPT (listed, place)", "listed - place AS reach")
    probes = probes.where(_meets_ratio(suffix_length, threshold, size))
    probes = probes.withColumn(
        "can_host", _may_be_similar(suffix_length, size, size, threshold)
    )

    can_host = F.col("can_host")
    shingle_stats = probes.groupBy("shingle").agg(
        F.max_by(
            "set_no", F.when(can_host, F.struct(suffix_length / size, -F.col("set_no")))
        ).alias("leader"),
        F.min(F.when(can_host, size)).alias("least_size"),
        (F.min("shard") != F.max("shard")).alias("crosses"),
    )
    candidates = skew_aware_join(
        probes,
        shingle_stats.where("crosses AND leader IS NOT NULL"),
        "shingle",
        "inner",
    )
    return candidates.where(
        _may_be_similar(suffix_length, size, F.col("least_size"), threshold)
    ).drop("crosses", "least_size")


def _find_candidate_shards(cross_shard: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``set_no, shard`` pairs where a set may still match an indexed set of another component.

    Sets in the leader's component are joined only with indexed sets outside it, which avoids
    self-joining a large component.
    """
    cross_shard = materialize_to_parquet(cross_shard)
    leader_labels = cross_shard.where("set_no = leader").select(
        "shingle", F.col("label").alias("leading_label")
    )
    probes = skew_aware_join(cross_shard, leader_labels, "shingle").withColumn(
        "is_led", F.col("label") == F.col("leading_label")
    )
    target_cols = F.col("shard").alias("to"), F.col("label").alias("other")
    targets = probes.where("can_host").groupBy("shingle", "is_led", *target_cols)
    targets = targets.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    keyed_targets = targets.withColumn(
        "is_led", F.explode(F.expr("IF(is_led, array(false), array(false, true))"))
    )
    joined = skew_aware_join(probes, keyed_targets, ["shingle", "is_led"], "inner")
    joined = joined.where("label != other AND shard != to AND size >= least_size")
    candidates = joined.where(
        _may_be_similar(
            F.least("reach", "most_reach"),
            F.col("size"),
            F.col("least_size"),
            threshold,
        )
    )
    return candidates.select("set_no", F.col("to").alias("shard")).distinct()


def _search(
    members: DataFrame, visits: DataFrame, threshold: Fraction, within: bool
) -> DataFrame:
    """Find links between labels by probing each shard with its visitors and, if ``within``, its own members."""
    indexed_sets = (
        members
        if within
        else members.join(visits.select("shard").distinct(), "shard", "left_semi")
    )
    find_links = partial(link_shards, threshold=threshold, within=within)
    return materialize_to_parquet(
        _colocate_by_shard(indexed_sets, members, visits).mapInArrow(
            find_links, "src long, dst long"
        )
    )


def _colocate_by_shard(
    indexed_sets: DataFrame, members: DataFrame, visits: DataFrame
) -> DataFrame:
    """Partition and sort by shard, placing each shard's ``indexed_sets`` before its visitors from other shards."""
    probe_sets = skew_aware_join(
        visits.distinct(), members.withColumnRenamed("shard", "home"), "set_no", "inner"
    )
    visitors = (
        probe_sets.where("shard != home")
        .withColumn("is_visitor", F.lit(True))
        .select(*ShingleSet._fields)
    )
    combined = (
        indexed_sets.withColumn("is_visitor", F.lit(False))
        .select(*ShingleSet._fields)
        .union(visitors)
    )
    return combined.repartition("shard").sortWithinPartitions("shard", "is_visitor")


def _compute_component_labels(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("set_no", "label")


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "set_no", "left").withColumn(
        "label", F.coalesce("label", "set_no")
    )


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count.cast("long") * min_ratio.denominator >= total * min_ratio.numerator


def _may_be_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return _meets_ratio(overlap, threshold / (1 + threshold), size + other_size)
