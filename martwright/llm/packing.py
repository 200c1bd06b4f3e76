"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Bin packing runs on the driver using only the histogram of piece lengths, which has at most `capacity` rows. The
plan maps the nth piece of each length to a sequence, and is joined back to the pieces to assign their positions.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from martwright.llm.bin_plan import BinPattern, plan_bins
from martwright.llm.frames import (
    add_row_position,
    evaluate_once,
    pack_row_struct,
    unpack_row_struct,
    configure_arrow_batch_size,
)
from martwright.llm.tokens import ID_BYTES, encode_token_ids
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.scratch import materialize

RUN_SCHEMA = "length bigint, first_position bigint, pieces bigint, first_sequence bigint, each bigint, first_offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start`, `length`, and `ids` as little-endian
    32-bit integers.

    The full `text` is tokenized and `eos_token_id` is appended, so a null or empty text yields one token. Only
    documents longer than `capacity` are split: the first piece holds the remainder, and the others are full.
    Rows with null or duplicate ids are processed normally. Empty input gives empty output, and other columns
    are not read.
    """
    configure_arrow_batch_size(documents.sparkSession)
    encoded = documents.select(
        "doc_id",
        encode_token_ids(col("text"), tokenizer_file, eos_token_id).alias("ids"),
    )
    piece_bytes = capacity * ID_BYTES

    def split_into_pieces(ids: Column) -> Column:
        def build_piece(end: Column) -> Column:
            start = greatest(end - piece_bytes, lit(0))
            return struct(
                start.alias("start"),
                substring(ids, start + 1, end - start).alias("ids"),
            )

        return transform(
            sequence(
                (F.length(ids) - 1) % piece_bytes + 1, F.length(ids), lit(piece_bytes)
            ),
            build_piece,
        )

    return encoded.select(
        "doc_id",
        posexplode_outer(evaluate_once(col("ids"), split_into_pieces)).alias(
            "piece", "part"
        ),
    ).selectExpr(
        "doc_id",
        "piece",
        f"part.start DIV {ID_BYTES} AS start",
        f"length(part.ids) DIV {ID_BYTES} AS length",
        "part.ids",
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a contiguous `offset`, aiming for the fewest sequences.

    Pieces of equal `length` are ordered by a hash of `doc_id` and `piece`; duplicate rows get separate positions.
    Other columns pass through unless their names collide with the new ones. Raises ValueError if a `length` is
    null or not between 1 and `capacity`.
    """
    rows = materialize(
        pack_row_struct(
            pieces, length=col("length").cast("bigint"), lot=xxhash64("doc_id", "piece")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )

    runs = create_local_dataframe(
        pieces.sparkSession, _iter_runs(plan_bins(histogram, capacity)), RUN_SCHEMA
    )
    assigned = (
        add_row_position(rows, ["length"], ["lot"])
        .join(broadcast(runs), "length")
        .withColumn("place", expr("position - first_position"))
        .filter("place >= 0 AND place < pieces")
        .withColumn("sequence_id", expr("first_sequence + place DIV each"))
        .withColumn("offset", expr("first_offset + place % each * length"))
    )
    return unpack_row_struct(assigned, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the unpadded `ids` for each `sequence_id`, with its pieces' `doc_ids` and `offsets` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids_expr = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _iter_runs(patterns: Iterable[BinPattern]) -> Iterator[tuple]:
    """Yield the run of pieces assigned to each length in each pattern. The run count is bounded by the capacity."""
    assigned_counts, sequence_id = Counter(), 0
    for num_bins, contents in patterns:
        offset = 0
        for length, pieces_per_bin in contents:
            yield length, assigned_counts[
                length
            ], num_bins * pieces_per_bin, sequence_id, pieces_per_bin, offset
            assigned_counts[length] += num_bins * pieces_per_bin
            offset += length * pieces_per_bin
        sequence_id += num_bins
