"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of token bytes.

BPE merges run once per distinct word in the corpus. Token ids are then joined back to word
positions in two parts. A bounded number of the most frequent words are broadcast and joined
map-side, so hot keys are never shuffled. The remaining words use a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from terrashelf.llm.batches import (
    to_binary_array,
    split_batches,
    flatten_to_bytes,
    gather_and_concat,
    sizes_to_offsets,
)
from terrashelf.llm.frames import (
    ROW_KEY,
    column,
    select_keyed_texts,
    configure_arrow_batch_size,
    materialize_to_parquet,
    text_or_empty,
    get_column_type,
)
from terrashelf.llm.tokens import (
    BYTE_SYMBOLS,
    ID_BYTES,
    ID_TYPE,
    broadcast_vocabulary,
    get_cached_encoder,
)
from terrashelf.llm.words import SplitTexts, split_words

MAX_FREQUENT_WORDS = 2**19

_MAX_FREQUENT_WORD_LENGTH = 32
_SMALL_BLOCK_BYTES = 2**19
# Sentinel rank for words outside the frequent set.
_RARE_WORD_RANK = 0


def build_word_table(
    docs: DataFrame, vocabulary: str, text_col: str = "text"
) -> DataFrame:
    """Return ``word, occurrences, ids`` for each distinct word, including its leading whitespace.

    Raises ValueError if the vocabulary's tokens may span word boundaries.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)
    if not get_cached_encoder(vocabulary_bc).word_by_word:
        raise ValueError(
            f"{vocabulary} is not known to encode word by word; use tokens.tokenize"
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            words = split_words(block["text"])
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.slots)}
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "word", _SMALL_BLOCK_BYTES):
            yield block.append_column(
                "ids", get_cached_encoder(vocabulary_bc).encode_words(block["word"])
            )

    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_words, "word binary, occurrences long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return materialize_to_parquet(
        word_counts.mapInArrow(
            encode_words, "word binary, occurrences long, ids binary"
        )
    )


def encode(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return ``doc_id, ids`` for each row, matching the ``tokenizers`` library's encoding of the full text.

    Special tokens are not added, but are recognised if they appear in the text. Null and empty texts
    produce no tokens. Null document ids and duplicate rows are handled like any other row; extra columns
    are ignored. ``frequent_words`` caps the number of broadcast words and does not affect the result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    word_table = build_word_table(texts, vocabulary)
    is_frequent = _build_frequent_word_filter(word_table, frequent_words)
    frequent_table = (
        word_table.where(is_frequent).toArrow().sort_by([("occurrences", "descending")])
    )
    frequent_words_bc, frequent_ids_bc = (
        docs.sparkSession.sparkContext.broadcast(frequent_table[name].combine_chunks())
        for name in ("word", "ids")
    )

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "ranks", _SMALL_BLOCK_BYTES):
            ranks, offsets = _decode_varints(block["ranks"])
            rare_ids = block["rare_ids"].flatten()
            indices = ranks - 1
            indices[ranks == _RARE_WORD_RANK] = len(frequent_ids_bc.value) + np.arange(
                len(rare_ids)
            )
            token_ids = gather_and_concat(
                pa.concat_arrays([frequent_ids_bc.value, rare_ids]), indices, offsets
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": token_ids})

    # Use a sort-merge join; a broadcast join would run an extra Python worker in each task.
    rare_word_ids = _lookup_rare_word_ids(
        texts, frequent_words_bc, word_table.where(~is_frequent)
    ).hint("merge")
    joined = (
        _encode_word_ranks(texts, frequent_words_bc)
        .join(rare_word_ids, ROW_KEY, "left")
        .select("doc_id", "ranks", "rare_ids")
    )
    return joined.mapInArrow(
        assemble_token_ids, f"doc_id {get_column_type(docs, id_col)}, ids binary"
    )


def decode(
    df: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from each row's token ids, including special tokens.

    The id-to-bytes table is only as large as the vocabulary, so it is broadcast and joined map-side.
    Null ids decode to null, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(
        build_token_bytes_table(vocabulary)
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.binary())]
        for block in split_batches([pa.record_batch({"ids": ids})], "ids"):
            data, offsets = flatten_to_bytes(block["ids"])
            indices = np.minimum(data.view(ID_TYPE), len(token_bytes_bc.value) - 1)
            texts.append(
                gather_and_concat(token_bytes_bc.value, indices, offsets // ID_BYTES)
            )
        return pc.if_else(ids.is_valid(), pa.concat_arrays(texts), None)

    return df.withColumn(
        text_col, F.make_valid_utf8(decode_ids(column(ids_col)).cast("string"))
    )


def build_token_bytes_table(vocabulary: str) -> pa.Array:
    """Return the bytes for each token id in a byte-level vocabulary, plus a final empty entry for unknown ids."""
    tokenizer = Tokenizer.from_file(vocabulary)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{vocabulary} has no byte-level decoder")
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    token_to_id = tokenizer.get_vocab()
    token_bytes = [b""] * (max(token_to_id.values()) + 2)
    for token, token_id in token_to_id.items():
        token_bytes[token_id] = (
            bytes(map(symbol_to_byte.get, token))
            if set(token) <= symbol_to_byte.keys()
            else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _build_frequent_word_filter(word_table: DataFrame, word_budget: int) -> Column:
    """Build a predicate matching up to ``word_budget`` of the most frequent short words, without sorting the table."""
    # A hash-derived fraction breaks ties between words with equal counts. There are at most 1,024 buckets.
    frequency_bucket = F.floor(
        16 * F.log2(F.col("occurrences") + F.pmod(F.hash("word"), F.lit(64)) / 64)
    )
    is_short = F.length("word") <= _MAX_FREQUENT_WORD_LENGTH
    for bucket, bucket_size in sorted(
        word_table.where(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        word_budget -= bucket_size
        if word_budget < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _lookup_ranks(words: SplitTexts, frequent_words_bc: Broadcast) -> np.ndarray:
    """Return the 1-based frequency rank of the word at each position, or ``_RARE_WORD_RANK`` for rare words."""
    return (
        pc.add(pc.index_in(words.distinct, frequent_words_bc.value), 1)
        .fill_null(_RARE_WORD_RANK)
        .to_numpy()[words.slots]
    )


def _encode_word_ranks(texts: DataFrame, frequent_words_bc: Broadcast) -> DataFrame:
    """Encode each text as word ranks, which cuts the shuffled bytes to a third of the text size."""

    def rank_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            words = split_words(block["text"])
            packed = _encode_varints(
                _lookup_ranks(words, frequent_words_bc), words.offsets
            )
            yield block.drop_columns("text").append_column("ranks", packed)

    return texts.mapInArrow(
        rank_words, texts.drop("text").schema.add("ranks", "binary")
    )


def _lookup_rare_word_ids(
    texts: DataFrame, frequent_words_bc: Broadcast, word_table: DataFrame
) -> DataFrame:
    """Return ``rare_ids`` per row key: the token ids of each text's rare words, ordered by position."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            words = split_words(block["text"])
            rare_indices = np.flatnonzero(
                _lookup_ranks(words, frequent_words_bc) == _RARE_WORD_RANK
            )
            row_indices = np.searchsorted(words.offsets, rare_indices, side="right") - 1
            keyed_positions = (
                block.select(ROW_KEY)
                .take(row_indices)
                .append_column(
                    "position", pa.array(rare_indices - words.offsets[row_indices])
                )
            )
            yield keyed_positions.append_column(
                "word", words.distinct.take(words.slots[rare_indices])
            )

    occurrences = texts.drop("doc_id").mapInArrow(
        extract_rare_words, "row_hash long, text_hash int, position long, word binary"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    return materialize_to_parquet(
        occurrences.join(word_table, "word")
        .groupBy(*ROW_KEY)
        .agg(ordered_ids.alias("rare_ids"))
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer lists as varints: seven data bits per byte, with the high bit as the continuation flag."""
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    starts = sizes_to_offsets(
        1 + np.searchsorted(128 ** np.arange(1, max_width), values, side="right")
    )
    data = np.empty(starts[-1], np.uint8)
    write_positions = starts[:-1]
    while len(values):
        has_more = values >= 128
        data[write_positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    return to_binary_array(data, starts[offsets])


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(packed)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending_indices = np.flatnonzero(widths > offset_from_end)
        values[pending_indices] = (
            values[pending_indices] << 7
            | data[ends[pending_indices] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, offsets)
