"""Earliest-deadline-first (EDF) scheduling of unit-time jobs, without iterating over time slots.

The higher-priority half of the jobs never waits for the other half, so it gets exactly the slots in which one of
its jobs is pending. A running sum over releases and slots identifies these, and the other half gets the rest.
Each half is split recursively until one job and one slot remain. Each level resolves one bit of the slot's job rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, shiftright

from martwright.llm.frames import add_row_position
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_measure,
)

THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def schedule_earliest_deadline_first(
    jobs: DataFrame, tie_breakers: Sequence[str], frame_size: int
) -> DataFrame:
    """Assign a `slot` to each job, prioritizing released jobs by `deadline`, then by `tie_breakers`.

    Jobs must have a non-negative `release` time. Running sums are computed in frames of `frame_size` slots and
    carried between frames, so `frame_size` controls partition granularity and does not affect the result.
    """
    ranked_jobs = add_row_position(
        jobs, [], ["deadline", *tie_breakers]
    ).withColumnRenamed("position", "rank")
    ranked_jobs, metrics = materialize_and_measure(ranked_jobs, jobs=count("*"))
    rank_bits = max(metrics["jobs"] - 1, 0).bit_length()
    local_bits = min(rank_bits, frame_size.bit_length())

    events = _build_events(ranked_jobs, frame_size)
    checkpointer = IterationCheckpointer()
    for bit in reversed(range(local_bits, rank_bits)):
        framed_events = events.withColumn("frame", expr(f"time DIV {frame_size}"))
        balances, _ = checkpointer.advance(
            _add_running_balance(framed_events, bit), events=count("*")
        )
        events = _set_rank_bit(
            skew_join(balances, _compute_backlogs(balances), ["part", "frame"]), bit
        )
    # Each `part` is now roughly the size of a frame, so the remaining bits need no further shuffles.
    events = events.withColumn("frame", shiftright("rank", local_bits)).repartition(
        "frame"
    )
    for bit in reversed(range(local_bits)):
        events = _set_rank_bit(
            _add_running_balance(events, bit).withColumn("backlog", lit(0)), bit
        )
    return materialize(
        ranked_jobs.join(
            events.filter("slot IS NOT NULL").select("rank", "slot"), "rank"
        ).drop("rank")
    )


def _build_events(ranked_jobs: DataFrame, frame_size: int) -> DataFrame:
    """Build one release event per `rank` and one event per occupied `slot`, with idle slots excluded from `time`."""
    queue = add_row_position(ranked_jobs.select("rank", "release"), [], ["release"])
    queue = materialize(queue.withColumn("frame", expr(f"position DIV {frame_size}")))
    idle_by_frame = queue.groupBy("frame").agg(expr("max(release - position) AS idle"))
    prior_idle = idle_by_frame.selectExpr(
        "frame", f"max(idle) OVER (ORDER BY frame {BEFORE_CURRENT_ROW}) AS carried"
    )
    idle_expr = f"greatest(carried, max(release - position) OVER (PARTITION BY frame ORDER BY position {THROUGH_CURRENT_ROW}))"
    events_expr = "stack(2, release - idle, rank, bigint(NULL), position, 0L, position + idle) AS (time, rank, slot)"
    return (
        skew_join(queue, prior_idle, "frame")
        .withColumn("idle", expr(idle_expr))
        .selectExpr(events_expr)
    )


def _add_running_balance(events: DataFrame, bit: int) -> DataFrame:
    """Add `part` (the higher rank bits) and its per-frame running `balance` of high-priority releases minus slots."""
    step_expr = f"IF(slot IS NULL, 1 - getbit(rank, {bit}), -1) AS step"
    balance_expr = f"sum(step) OVER (PARTITION BY frame, part ORDER BY time, slot {THROUGH_CURRENT_ROW}) AS balance"
    return events.selectExpr(
        "*", f"shiftright(rank, {bit + 1}) AS part", step_expr
    ).selectExpr("*", balance_expr)


def _compute_backlogs(balances: DataFrame) -> DataFrame:
    """Compute the `backlog` of pending high-priority jobs per `part` at the start of each `frame`."""
    window = f"OVER (PARTITION BY part ORDER BY frame {BEFORE_CURRENT_ROW})"
    frame_stats = balances.groupBy("part", "frame").agg(
        F.sum("step").alias("change"), F.min("balance").alias("lowest")
    )
    opening_balances = frame_stats.selectExpr(
        "*", f"coalesce(sum(change) {window}, 0) AS opening"
    )
    return opening_balances.selectExpr(
        "part",
        "frame",
        f"opening - least(0, min(opening + lowest) {window}) AS backlog",
    )


def _set_rank_bit(balances: DataFrame, bit: int) -> DataFrame:
    """Set `bit` in the `rank` of slots with no pending high-priority job, indicated by a new minimum balance."""
    min_expr = f"least(-backlog, min(balance) OVER (PARTITION BY frame, part ORDER BY time, slot {BEFORE_CURRENT_ROW}))"
    rank_expr = (
        f"rank + IF(slot IS NOT NULL AND balance < {min_expr}, {1 << bit}L, 0L) AS rank"
    )
    return balances.selectExpr("frame", "time", "slot", rank_expr)
