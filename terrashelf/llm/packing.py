"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Spark counts the pieces of each length and ranks them. ``packing_plan`` then packs the full length
histogram, whose size is bounded by the sequence capacity. Each piece looks up its sequence by rank,
so packing is global across the corpus while each task processes only its own rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.llm.frames import column, unpack_row, materialize_to_parquet, pack_row
from terrashelf.llm.packing_plan import plan_packing
from terrashelf.llm.tokens import ID_BYTES, count_token_ids
from terrashelf.operators.sequences import add_row_numbers

SEQUENCE_TOKENS = 4096
LARGE_PIECE_RATIO = 1 / 3
NUM_SIZE_GROUPS = 128


def split_documents(
    encoded: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Split documents only at multiples of ``capacity`` tokens, returning ``doc_id, piece, start, length, ids``.

    Rows with null or empty token ids produce no pieces. Other columns are ignored.
    """
    docs = encoded.select(
        column(id_col).alias("doc_id"), column(ids_col).alias("ids")
    ).where(count_token_ids("ids") > 0)
    starts = F.sequence(
        F.lit(0).cast("long"), count_token_ids("ids") - 1, F.lit(capacity).cast("long")
    )
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
    )
    pieces = docs.select(
        "doc_id", F.posexplode(starts).alias("piece", "start"), "ids"
    ).withColumn("ids", ids)
    return pieces.select(
        "doc_id", "piece", "start", count_token_ids("ids").alias("length"), "ids"
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    tie_breaks: tuple[str, ...] = ("doc_id", "piece"),
    large_piece_ratio: float = LARGE_PIECE_RATIO,
    num_groups: int = NUM_SIZE_GROUPS,
) -> DataFrame:
    """Assign pieces to sequences, adding or replacing ``sequence_id`` and ``offset`` (zero-based, no gaps).

    Pieces of equal length are placed in ``tie_breaks`` order, and duplicate rows are placed
    separately. Rows whose length is null or outside 1 to ``capacity`` get nulls. All columns are
    carried through, so drop ``ids`` first if only the layout is needed.
    """
    if capacity < 1 or num_groups < 1 or not 0 < large_piece_ratio <= 1:
        raise ValueError(
            "capacity and groups must be positive, and large_share above 0 and at most 1"
        )
    length = column(length_col).cast("long")
    rows = materialize_to_parquet(
        pieces.select(
            pack_row(), F.when(length.between(1, capacity), length).alias("length")
        )
    )
    counts = dict(rows.where("length IS NOT NULL").groupBy("length").count().collect())
    placements = plan_packing(counts, capacity, large_piece_ratio, num_groups) or [
        (0, 0, 1, 0)
    ]
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(placements, np.int64).T)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        plan_indices = (
            np.searchsorted(plan.value[0], ranks.to_numpy(), side="right") - 1
        )
        first_rank, first_bin, per_bin, first_offset = plan.value[:, plan_indices]
        bin_delta, index_in_bin = np.divmod(ranks.to_numpy() - first_rank, per_bin)
        positions = [
            first_bin + bin_delta,
            first_offset + index_in_bin * lengths.fill_null(0).to_numpy(),
        ]
        return pa.StructArray.from_arrays(
            positions, ["sequence_id", "offset"], mask=lengths.is_null()
        )

    ranked = add_row_numbers(
        rows,
        [F.desc_nulls_last("length"), *(F.col("row")[name] for name in tie_breaks)],
    )
    assigned = ranked.select("row", assign_positions("row_no", "length").alias("place"))
    return unpack_row(
        assigned,
        {"sequence_id": F.col("place.sequence_id"), "offset": F.col("place.offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` from packed pieces that still have their token ids.

    Offsets mark boundaries that attention must not cross. Each group is one sequence, so its size is bounded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), doc_ids, offsets)
