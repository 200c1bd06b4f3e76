"""Mix sources to target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks. Block i (zero-based) of a source with weight w is released at
floor(i / w) and due before ceil((i + 1) / w). Each slot takes the released block with the earliest deadline.
After any t slots, every source's block count therefore differs from its target w * t by less than one.

Every source gets its own stream, however small its weight. Release times and deadlines are computed from the
weight as an integer ratio, so rounding errors do not accumulate.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from martwright.llm.deadlines import schedule_earliest_deadline_first
from martwright.llm.frames import add_row_position, pack_row_struct, unpack_row_struct
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize, materialize_and_measure

KEY_COLUMNS = ("doc_id", "source", "text_hash")
SCHEDULE_COLUMNS = (
    "stream",
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
)
# Explicit weights are scaled to integers so that the largest has this many digits, exceeding float precision.
WEIGHT_DIGITS = 21
WHOLE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixConfig:
    """Target document proportions per source, and the granularity at which they are enforced.

    `weights` maps sources to relative weights; omitted sources get zero weight. If it is None, a source's weight
    equals its document count up to the size of the typical document's source, and beyond that grows only
    with exponent `temperature`. This downsamples the largest sources and uses the others in full.
    These default weights are measured in blocks, rounded up because a final partial block takes a full slot.

    `frame` is the approximate number of slots scheduled together. It does not affect the result.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 0.5
    block_documents: int = 4
    frame: int = 3600
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.block_documents < 1
            or self.frame < 2
            or any(weight < 0 for weight in (self.weights or {}).values())
        ):
            raise ValueError(
                "Blocks need a document and frames two slots, and weights must not be negative."
            )

    def quota(self, source: Column, doc_count: Column, typical_size: int) -> Column:
        """Return a source's relative weight as an integer."""
        if self.weights is None:
            scaled_count = F.round(
                typical_size * F.pow(doc_count / typical_size, self.temperature), 4
            )
            return greatest(
                F.ceil(least(doc_count, scaled_count) / self.block_documents), lit(1)
            ).cast(WHOLE)
        weights = {
            name: Decimal(str(float(weight))) for name, weight in self.weights.items()
        }
        shift = WEIGHT_DIGITS - 1 - max(weights.values(), default=Decimal(0)).adjusted()
        cases = (
            when(source.eqNullSafe(name), str(ceil(weight.scaleb(shift))))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit("0")).cast(WHOLE)


def schedule(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `source`, `stream`, `weight`, `block`, `release`, `deadline` and `slot` for each row.

    The mix ends when the first source is exhausted, at the minimum ratio of blocks to weight. Rows before that
    point are marked `selected`; the rest get later slots, still between their release time and deadline. Rows
    from zero-weight sources are not selected and have nulls in the other schedule columns.

    A null source is treated as a separate source, and null ids and texts are scheduled normally. Rows with the
    same id, source and text get separate positions. Deadline ties go to the lower stream number.
    Text length is ignored. Empty input gives empty output, and other columns are not read.
    """
    return _schedule_keys(documents.select(*_build_key_columns()), config).select(
        "doc_id", "source", *SCHEDULE_COLUMNS
    )


def interleave(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows selected by `schedule`, unchanged and ordered by slot.

    Only the key columns are scheduled, so here rows with the same id, source and text share one position.
    """
    slots = (
        _schedule_keys(documents.select(*_build_key_columns()).distinct(), config)
        .filter("selected")
        .select(*KEY_COLUMNS, "slot")
    )
    rows = pack_row_struct(documents, **dict(zip(KEY_COLUMNS, _build_key_columns())))
    return unpack_row_struct(
        skew_join(
            rows, materialize(slots), KEY_COLUMNS, "inner", nulls_match=True
        ).orderBy("slot", *KEY_COLUMNS)
    )


def _build_key_columns() -> list[Column]:
    return [
        col("doc_id"),
        col("source").cast("string"),
        xxhash64("text").alias("text_hash"),
    ]


def _schedule_keys(keys: DataFrame, config: MixConfig) -> DataFrame:
    keys = materialize(keys)
    streams, metrics = materialize_and_measure(
        _build_streams(keys, config),
        used_up=expr("coalesce(min(blocks * total DIV quota), 0)"),
        last_due=expr("coalesce(min((blocks * total + quota - 1) DIV quota), 0)"),
        longest=expr("coalesce(max(blocks / weight), 0)"),
    )
    if metrics["longest"] >= 2**62:
        raise ValueError(
            "A weight is too small for its source's slots to be numbered. Use 0 to leave the source out."
        )
    blocks = schedule_earliest_deadline_first(
        materialize(_build_blocks(streams, config)), ["stream"], config.frame
    )

    shuffle_key = xxhash64(lit(config.seed), *KEY_COLUMNS)
    stream_lookup = streams.select("source", "stream", "weight")
    shuffled = skew_join(keys, stream_lookup, "source", nulls_match=True).withColumn(
        "lot", shuffle_key
    )
    block = expr(f"IF(stream IS NULL, NULL, position DIV {config.block_documents})")
    rows = skew_join(
        add_row_position(shuffled, ["stream"], ["lot"]).withColumn("block", block),
        blocks,
        ["stream", "block"],
    )
    # If the mix ends partway through a slot, include that slot only if its block is due.
    is_selected = expr(
        f"coalesce(slot < {metrics['used_up']} OR deadline <= {metrics['last_due']}, false)"
    )
    return rows.withColumn("selected", is_selected).select(
        *KEY_COLUMNS, *SCHEDULE_COLUMNS
    )


def _build_streams(keys: DataFrame, config: MixConfig) -> DataFrame:
    """Return `stream`, `blocks` and `weight` (`quota` / `total`) for each source with a positive weight."""
    source_counts = keys.groupBy("source").agg(count("*").alias("documents"))
    source_counts, metrics = materialize_and_measure(
        source_counts,
        typical=expr("exp(sum(documents * ln(documents)) / sum(documents))"),
    )
    quota = config.quota(
        col("source"), col("documents"), round(metrics["typical"] or 1)
    )
    weighted = source_counts.withColumn("quota", quota).filter("quota > 0")
    (total_quota,) = weighted.selectExpr("coalesce(sum(quota), 1)").first()
    return add_row_position(weighted, [], ["source"]).selectExpr(
        "source",
        "int(position) AS stream",
        f"ceil(documents / {config.block_documents}) AS blocks",
        "quota",
        f"CAST('{total_quota}' AS {WHOLE}) AS total",
        f"double(quota) / {total_quota}D AS weight",
    )


def _build_blocks(streams: DataFrame, config: MixConfig) -> DataFrame:
    """Generate each stream's blocks with their `release` and `deadline`, spreading long streams across tasks."""
    chunks = streams.selectExpr(
        "*", f"explode(sequence(0L, blocks - 1, {config.frame}L)) AS start"
    )
    block_expr = (
        f"explode(sequence(start, least(start + {config.frame}, blocks) - 1)) AS block"
    )
    release_expr = "block * total DIV quota AS release"
    deadline_expr = "((block + 1) * total + quota - 1) DIV quota AS deadline"
    return (
        chunks.repartition("stream", "start")
        .selectExpr("*", block_expr)
        .selectExpr("stream", "block", release_expr, deadline_expr)
    )
