"""Tokenization using vocabulary files from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Trainers read this format,
and Spark can slice, concatenate and hash it without unpacking. Use ``unpack_token_ids`` to get an integer array.
"""

import json
import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrashelf.llm.batches import to_binary_array, split_batches, gather_and_concat
from terrashelf.llm.frames import (
    select_keyed_texts,
    configure_arrow_batch_size,
    get_column_type,
)
from terrashelf.llm.words import PLAIN_WORD, supports_per_word_encoding, split_words

ID_BYTES = 4
ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _NON_PRINTABLE.index(byte))
    for byte in range(256)
)

# Limits on entry count and word length in bytes, which bound the memory of each worker's word cache.
_WORDS_KEPT, _LONGEST_KEPT = 2**20, 32


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer that caches token ids per word, with truncation and padding disabled."""

    def __init__(self, definition: str, words_kept: int = _WORDS_KEPT) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_by_word = supports_per_word_encoding(json.loads(definition))
        self._words_kept = words_kept
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. If per-word encoding is supported, only uncached words are tokenized."""
        if not self.word_by_word:
            ids_per_text = (self._ids_of(text) for text in texts.to_pylist())
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
            )
        words = split_words(texts)
        return gather_and_concat(
            self._recall(words.distinct), words.slots, words.offsets
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words from ``split_words``. Plain words go directly to the BPE model, which is four times faster."""
        normalizer = self.tokenizer.normalizer
        bpe_tokenize = self.tokenizer.model.tokenize
        lowercases = normalizer is not None and normalizer.normalize_str("A") == "a"
        strips_space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0] == "a"
        ids, offsets = [], [0]
        for word_bytes in words.to_numpy(zero_copy_only=False):
            word = word_bytes.decode()
            if PLAIN_WORD.fullmatch(word):
                word = word.lstrip() if strips_space else word
                symbols = (
                    (word.lower() if lowercases else word)
                    .encode()
                    .decode("latin-1")
                    .translate(BYTE_SYMBOLS)
                )
                ids += [token.id for token in bpe_tokenize(symbols)]
            else:
                ids += self._ids_of(word)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets) * ID_BYTES)

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache, evicting the least frequently used entries when it is full."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self.encode_words(new_words)
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)

        is_cacheable = pc.binary_length(new_words).to_numpy() <= _LONGEST_KEPT
        self._uses[cache_hits] += 1
        self._uses = np.append(self._uses, np.ones(is_cacheable.sum(), np.int32))
        self._words = pa.concat_arrays([self._words, new_words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        if len(self._words) > self._words_kept:
            retained = np.argsort(-self._uses, kind="stable")[
                : self._words_kept * 3 // 4
            ]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        return ids


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_cached_encoder(vocab_broadcast: Broadcast) -> Encoder:
    """Return this process's encoder, which is cached on the broadcast value for reuse across tasks."""
    cache = vocab_broadcast.value
    if "encoder" not in cache:
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


def tokenize(
    docs: DataFrame,
    vocab_path: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, preserving partitioning and row order.

    Null text is treated as empty. If given, ``end_id`` is appended to each document.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocab_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": get_cached_encoder(vocab_broadcast).encode(block["text"]),
                }
            )

    texts = select_keyed_texts(docs, id_col, text_col).select("doc_id", "text")
    encoded_df = texts.mapInArrow(
        encode_partition, f"doc_id {get_column_type(docs, id_col)}, ids binary"
    )
    return (
        encoded_df
        if end_id is None
        else encoded_df.withColumn(
            "ids", F.concat("ids", F.lit(struct.pack("<I", end_id)))
        )
    )


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(ids) / ID_BYTES).cast("long")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack a binary value into an array of token ids."""
    big_endian = F.regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return F.transform(
        F.regexp_extract_all(big_endian, F.lit(".{8}"), 0),
        lambda x: F.conv(x, 16, 10).cast("long"),
    )
