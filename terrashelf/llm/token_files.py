"""Binary token id files for model training, with Elias-Fano encoded document boundaries.

A folder contains *shards* of whole documents, each stored as three files in ``shards/``:

- ``<name>.ids``: the concatenated token ids, as little-endian unsigned integers of ``id_bytes`` bytes;
- ``<name>.ef``: the start offset of each document and the end offset of the last (see ``elias_fano``);
- ``<name>.docs``: the document ids, as Parquet.

A manifest table lists the shards in order. Every task attempt writes to unique file names and the
manifest is committed last, so files from failed attempts are never read, and overwriting a folder
takes effect only after the whole write succeeds.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrashelf.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    split_batches,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_batch_ranges,
)
from terrashelf.llm.elias_fano import EliasFano
from terrashelf.llm.frames import (
    select_keyed_texts,
    get_shuffle_partitions,
    materialize_to_parquet,
    get_column_type,
)
from terrashelf.llm.tokens import ID_BYTES, ID_TYPE, tokenize
from terrashelf.operators.sequences import aggregate_preceding_rows
from terrashelf.sinks.files import write_and_read_back
from terrashelf.sources.filesystem import to_arrow_location
from terrashelf.sources.tables import read_output

SHARD_TOKENS = 2**26


def write_token_files(
    docs: DataFrame,
    vocab_path: str,
    folder: str,
    end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every row, write the token ids in ascending document id order, and return the manifest.

    The manifest has ``name, id_bytes, least_id, n_docs, n_tokens``, plus ``docs_before, tokens_before``
    as running totals over the preceding shards. A shard holds at most ``shard_tokens`` tokens, or a single
    document. Token ids use two bytes if the vocabulary and ``end_id`` fit, otherwise four.

    Null text is treated as empty, so it contains only ``end_id`` if one is given. Null document ids sort
    first, ties are ordered by a hash of the text, and duplicate rows are preserved. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    location = to_arrow_location(spark, f"{folder}/shards")
    id_bytes = (
        2
        if max(*Tokenizer.from_file(vocab_path).get_vocab().values(), end_id or 0)
        < 2**16
        else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in groupby(
            _assign_shards(batches, shard_tokens), key=lambda pair: pair[0]
        ):
            entry = _write_shard((block for _, block in shard), location, id_bytes)
            yield pa.record_batch(
                {
                    "place": [TaskContext.get().partitionId() << 32 | shard_index],
                    **entry,
                }
            )

    sort_cols = ["doc_id", "row_hash"]
    sorted_df = (
        select_keyed_texts(docs, id_col, text_col)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = f"place long, name string, id_bytes long, least_id {get_column_type(docs, id_col)}, n_docs long, n_tokens long"
    shards = materialize_to_parquet(
        tokenize(sorted_df, vocab_path, end_id).mapInArrow(write_partition, schema)
    )

    sizes = {"docs_before": F.col("n_docs"), "tokens_before": F.col("n_tokens")}
    manifest = aggregate_preceding_rows(
        shards.withColumns(sizes), [], ["place"], dict.fromkeys(sizes, F.sum)
    )
    return write_and_read_back(
        manifest.fillna(0, list(sizes)).drop("place"), folder, "manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, first: int = 0, count: int | None = None
) -> DataFrame:
    """Read a folder's documents as ``doc_no, doc_id, start, ids``, where ``start`` is the global token offset.

    ``first`` and ``count`` limit the read to a range of zero-based ``doc_no`` values. Document
    boundaries are located with Elias-Fano select, so only the token ids in that range are fetched.
    """
    location = to_arrow_location(spark, f"{folder}/shards")
    manifest = read_output(spark, f"{folder}/manifest")
    end = (
        F.col("n_docs")
        if count is None
        else F.least("n_docs", first + count - F.col("docs_before"))
    )
    shard_ranges = manifest.withColumns(
        {"begin": F.greatest(F.lit(0), first - F.col("docs_before")), "end": end}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, location)

    shards = shard_ranges.where(F.col("begin") < F.col("end")).repartitionByRange(
        get_shuffle_partitions(spark), "docs_before"
    )
    return shards.mapInArrow(
        read_partition,
        f"doc_no long, doc_id {get_column_type(manifest, 'least_id')}, start long, ids binary",
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    shard_index = tokens_in_shard = 0
    for block in split_batches(
        batches, "ids", min(BLOCK_BYTES, shard_tokens * ID_BYTES)
    ):
        tokens_in_block = len(flatten_to_bytes(block["ids"])[0]) // ID_BYTES
        if tokens_in_shard + tokens_in_block > shard_tokens:
            shard_index, tokens_in_shard = shard_index + 1, 0
        tokens_in_shard += tokens_in_block
        yield shard_index, block


def _write_shard(
    blocks: Iterable[pa.RecordBatch], location: str, id_bytes: int
) -> dict:
    filesystem, root = FileSystem.from_uri(location)
    filesystem.create_dir(root)
    name, doc_ids, lengths = uuid.uuid4().hex, [], []
    with filesystem.open_output_stream(f"{root}/{name}.ids") as file:
        for block in blocks:
            data, offsets = flatten_to_bytes(block["ids"])
            file.write(data.view(ID_TYPE).astype(f"<u{id_bytes}"))
            # Copy the document ids, since a slice would keep the whole batch in memory.
            doc_ids.append(pa.concat_arrays([block["doc_id"]]))
            lengths.append(np.diff(offsets) // ID_BYTES)
    boundaries = sizes_to_offsets(np.concatenate(lengths))
    doc_ids = pa.concat_arrays(doc_ids)
    with filesystem.open_output_stream(f"{root}/{name}.ef") as file:
        file.write(EliasFano.of(boundaries).to_bytes())
    encoding = "DELTA_BINARY_PACKED" if pa.types.is_integer(doc_ids.type) else "PLAIN"
    with filesystem.open_output_stream(f"{root}/{name}.docs") as file:
        pq.write_table(
            pa.table({"doc_id": doc_ids}),
            file,
            use_dictionary=False,
            column_encoding=encoding,
        )
    sizes = {"n_docs": [len(doc_ids)], "n_tokens": boundaries[-1:]}
    return {"name": [name], "id_bytes": [id_bytes], "least_id": doc_ids[:1], **sizes}


def _read_shard(shard: dict, location: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(location)
    stem = f"{root}/{shard['name']}"
    id_bytes = shard["id_bytes"]
    begin = shard["begin"]
    with filesystem.open_input_file(f"{stem}.ef") as file:
        boundaries = EliasFano.from_bytes(file.read()).select(begin, shard["end"] + 1)
    with filesystem.open_input_file(f"{stem}.docs") as file:
        doc_ids = (
            pq.ParquetFile(file)
            .read(use_threads=False)["doc_id"]
            .combine_chunks()[begin:]
        )
    with filesystem.open_input_file(f"{stem}.ids") as file:
        if file.size() != shard["n_tokens"] * id_bytes:
            raise ValueError(
                f"{stem}.ids does not have the size that the manifest gives"
            )
        for start, stop in iter_batch_ranges(
            np.diff(boundaries), BLOCK_BYTES // ID_BYTES
        ):
            offsets = boundaries[start : stop + 1]
            data = file.read_at(
                int(offsets[-1] - offsets[0]) * id_bytes, int(offsets[0]) * id_bytes
            )
            ids = np.frombuffer(data, f"<u{id_bytes}").astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_no": shard["docs_before"] + begin + np.arange(start, stop),
                    "doc_id": doc_ids[start:stop],
                    "start": shard["tokens_before"] + offsets[:-1],
                    "ids": to_binary_array(ids, (offsets - offsets[0]) * ID_BYTES),
                }
            )
