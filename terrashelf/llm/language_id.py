"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, *Language Geometry Using Random Indexing* (2016). Every letter has
a random vector of +1 and -1. A trigram *binds* its letter vectors by permuting each by its position
and multiplying them, and a profile *bundles* a text's trigrams by summing them. Trigrams are weighted
by the square root of their count, so that a few frequent words do not dominate.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.batches import split_batches, splitmix64_mix
from terrashelf.llm.frames import (
    column,
    configure_arrow_batch_size,
    unpack_row,
    text_or_empty,
    pack_row,
)
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join

DEFAULT_DIMENSIONS = 2048
UNDETERMINED = "und"
# Limits the size of the broadcast prototypes.
MAX_LANGUAGES = 4096

_LEAST_SHARE_OF_MEDIAN = 0.4
_CHANCE_DEVIATIONS = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_TEXTS_PER_STEP, _TRIGRAMS_PER_STEP = 96, 512


class LanguageProfiles(NamedTuple):
    """The learned languages in ascending order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = DEFAULT_DIMENSIONS,
) -> LanguageProfiles:
    """Learn one prototype per language by summing the trigram vectors of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    ``dimensions`` must be a multiple of 64 and at least 192. The result does not depend on row order.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64 and at least 192")
    configure_arrow_batch_size(docs.sparkSession)

    def count_trigrams_by_lang(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            text_indices, trigrams, counts = _count_trigrams(block["text"].to_pylist())
            table = pa.table(
                {
                    "lang": block["lang"].take(text_indices),
                    "trigram": trigrams,
                    "count": counts,
                }
            )
            yield from table.group_by(["lang", "trigram"], use_threads=False).aggregate(
                [("count", "sum")]
            ).to_batches()

    def sum_vectors_by_lang(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            arrays = (
                values.to_numpy()
                for values in (languages.indices, batch["trigram"], batch["count"])
            )
            sums = _sum_trigram_vectors(
                *arrays, len(languages.dictionary), dimensions, np.float64
            )
            yield pa.record_batch({"lang": languages.dictionary, "sums": list(sums)})

    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        count_trigrams_by_lang, "lang string, trigram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("count").alias("count")
    )
    partial_sums = total_counts.mapInArrow(
        sum_vectors_by_lang, "lang string, sums array<double>"
    ).select("lang", F.posexplode("sums"))
    total_sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("col"))
    vectors = total_sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "col")))["col"]
    )
    profile_rows = sorted(vectors.take(MAX_LANGUAGES + 1))
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    prototypes = np.array([vector for _, vector in profile_rows]).reshape(
        len(profile_rows), dimensions
    )
    return LanguageProfiles(
        [lang for lang, _ in profile_rows],
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, classifying each row independently on its full text.

    Predicts the language whose prototype has the highest cosine similarity to the text's profile,
    breaking ties by name. The score is that similarity, clipped at 0, and grows with text length;
    the chance baseline is about ``1 / sqrt(dimensions)``. The result is ``und`` with score 0 if the
    text is null or has no letters, or if no languages were learned.
    """
    configure_arrow_batch_size(docs.sparkSession)
    prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    languages = [*profiles.languages, UNDETERMINED]

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = []
        for block in split_batches([pa.record_batch({"text": texts})], "text"):
            for chunk in batched(block["text"].to_pylist(), _TEXTS_PER_STEP):
                predictions += [
                    (languages[index], score)
                    for index, score in zip(
                        *_find_nearest_prototypes(chunk, prototypes.value)
                    )
                ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so a downstream filter on the prediction does not evaluate it again.
    prediction = predict_language.asNondeterministic()(text_or_empty(text_col)).alias(
        "guess"
    )
    return unpack_row(
        docs.select(pack_row(), prediction),
        {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")},
    )


def with_acceptance(
    predictions: DataFrame,
    length_col: str = "n_chars",
    dimensions: int = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Add or replace ``accepted`` on ``identify_languages`` output, which is read twice and should be materialized.

    A text is rejected if its score is at chance level or far below the median for its language and
    length bucket. This filters out unknown scripts and repeated-word junk while keeping short texts,
    whose scores are all low. A null length is treated as 0.
    """
    length_bucket = F.floor(F.log2(F.greatest(column(length_col), F.lit(1)))).alias(
        "length_class"
    )
    bucketed = predictions.select(pack_row(), "lang_pred", "score", length_bucket)
    # Rounding limits each median aggregation to about 100 distinct values.
    medians = bucketed.groupBy("lang_pred", "length_class").agg(
        F.median(F.round("score", 2)).alias("median")
    )
    min_score = F.greatest(
        _LEAST_SHARE_OF_MEDIAN * F.col("median"),
        F.lit(_CHANCE_DEVIATIONS / dimensions**0.5),
    )
    with_medians = skew_aware_join(
        bucketed, broadcast_if_small(medians), ["lang_pred", "length_class"]
    )
    return unpack_row(with_medians, {"accepted": F.col("score") >= min_score})


def _find_nearest_prototypes(
    texts: tuple[str, ...], prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's nearest prototype (-1 if none) and its cosine similarity."""
    if not len(prototypes):
        return np.full(len(texts), -1), np.zeros(len(texts))
    vectors = _sum_trigram_vectors(
        *_count_trigrams(texts), len(texts), prototypes.shape[1], np.float32
    ).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (vectors @ prototypes.T / np.maximum(norms, 1)[:, None]).round(9)
    return np.where(norms > 0, similarities.argmax(axis=1), -1), similarities.max(
        axis=1
    ).clip(0, 1)


def _count_trigrams(
    texts: tuple[str, ...] | list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, packed code points and count for each distinct trigram in each text.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """
    per_text_counts = []
    for text in texts:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        symbols = np.where(is_letter, code_points, _SPACE)[
            np.append(True, is_letter[1:] | is_letter[:-1])
        ].astype(np.int64)
        trigrams = (
            symbols[:-2] << 2 * _CODE_POINT_BITS
            | symbols[1:-1] << _CODE_POINT_BITS
            | symbols[2:]
        )
        per_text_counts.append(np.unique(trigrams, return_counts=True))
    trigrams, counts = zip(*per_text_counts)
    return (
        np.repeat(np.arange(len(per_text_counts)), list(map(len, counts))),
        np.concatenate(trigrams),
        np.concatenate(counts),
    )


def _sum_trigram_vectors(
    group_indices: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
    dtype: type,
) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each of ``num_groups`` groups.

    Weights are integers, so the sums are exact and do not depend on batching.
    """
    encoded = pa.array(trigrams).dictionary_encode()
    weights = np.zeros((num_groups, len(encoded.dictionary)), dtype)
    weights[group_indices, encoded.indices.to_numpy()] = np.rint(4 * np.sqrt(counts))
    negative_sums = np.zeros((num_groups, dimensions), dtype)
    for start in range(0, weights.shape[1], _TRIGRAMS_PER_STEP):
        chunk = slice(start, start + _TRIGRAMS_PER_STEP)
        negative_sums += weights[:, chunk] @ encode_trigram_signs(
            encoded.dictionary[chunk].to_numpy(), dimensions
        ).astype(dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def encode_trigram_signs(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams as sign-bit vectors (1 for -1, 0 for +1), so multiplication becomes XOR.

    Each letter's vector is derived from its code point, and the permutation rotates it by 64 positions.
    """
    trigram_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        letters, letter_indices = np.unique(
            trigrams >> position * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1,
            return_inverse=True,
        )
        letter_vectors = splitmix64_mix(
            splitmix64_mix(letters.astype(np.uint64))[:, None]
            + np.arange(trigram_vectors.shape[1], dtype=np.uint64)
        )
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_indices]
    return np.unpackbits(trigram_vectors.astype("<u8").view(np.uint8), axis=1)
