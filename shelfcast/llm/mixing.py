"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into *blocks*, and each *slot* of the mixed stream
holds one block. Block j of a source with weight w is released at slot floor(j / w) and due before
slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline.
After any t slots, each source's block count differs from w * t by less than one (Baruah et al.,
"Proportionate Progress", 1996). Sorting by deadline alone would let a high-weight source exceed
that bound.

Weights are rounded to an integer number of *turns* (slots) per *period*, after which the schedule
repeats. Only one period is computed sequentially, and each block's slot is derived arithmetically,
regardless of corpus size. The implementation uses only DataFrame operations.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.columns import evaluate_once, unique_column_name
from shelfcast.llm.offsets import with_offset
from shelfcast.sources.scratch import checkpoint


@dataclass(frozen=True)
class MixSettings:
    """Block sizing and stopping strategy for the mixed stream.

    Weights and `block_size` are measured in documents, or in units of the `size` column, such as
    tokens. With `repeat`, smaller sources are repeated until every document has been emitted.
    Otherwise, the stream ends as soon as any source would have to repeat. `resolution` is the
    approximate period length and the maximum number of sources.
    """

    block_size: int = 8
    size: str | None = None
    repeat: bool = True
    resolution: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or self.resolution < 1:
            raise ValueError("block_size and resolution must be positive")

    def size_of_row(self) -> Column:
        return (greatest(self.size, lit(1)) if self.size else lit(1)).cast("bigint")


DEFAULT_MIX = MixSettings()


def fixed_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Build a DataFrame of `source` and `weight`. The weights need not sum to 1."""
    rows = [
        struct(
            lit(source).cast("string").alias("source"),
            lit(float(weight)).alias("weight"),
        )
        for source, weight in weights.items()
    ]
    return spark.range(1).select(inline(array(*rows)))


def tempered_weights(
    docs: DataFrame, exponent: float = 0.7, settings: MixSettings = DEFAULT_MIX
) -> DataFrame:
    """Weight each source by its size raised to `exponent`: 1 is proportional and 0 is uniform."""
    total_size = F.sum(settings.size_of_row())
    return docs.groupBy("source").agg(F.pow(total_size, exponent).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = DEFAULT_MIX
) -> DataFrame:
    """Return one row per document occurrence, with `position` giving its order in the stream.

    Also adds the zero-based `epoch`, the source's `block`, that block's `release`, `deadline` and
    `slot`, and the source's rounded `weight`. A document belongs to the block in which it starts.
    Deadline ties are broken by source sort order.

    Null is treated as a regular source. Sources without a positive weight or without documents are
    excluded, and multiple weights for a source are summed. Document text is not read. Sizes that
    are null or below 1 count as 1. Duplicate rows and rows with null ids each get their own
    positions. Existing output columns are overwritten, and empty input produces empty output.
    """
    schedule = _build_schedule(_allocate_turns(docs, weights, settings))
    plan_col, turn_col, offset_col, epoch_col = (
        unique_column_name(docs, name) for name in ("plan", "turn", "offset", "epoch")
    )
    source_plans = _compute_quotas(schedule, settings).select(
        struct("*").alias(plan_col)
    )
    plan = col(plan_col)
    block_size = lit(settings.block_size)

    sort_hash = xxhash64("doc_id", lit(settings.seed))
    shuffled = with_offset(
        docs.join(broadcast(source_plans), col("source").eqNullSafe(plan.source)),
        offset_col,
        settings.size_of_row(),
        group=plan.number,
        stretch=floor(sort_hash / 2.0**64 * sqrt(plan.n_docs)),
        order=[sort_hash, "doc_id"],
    )
    n_epochs = _ceil_div(plan.quota - col(offset_col), plan.total)
    start_offset = col(epoch_col) * plan.total + col(offset_col)
    block = _div(start_offset, block_size)
    slot = _div(block, plan.n_turns) * plan.period + col(turn_col).slot
    slot_lookup = schedule.select(struct("number", "turn", "slot").alias(turn_col))
    join_condition = (col(turn_col).number == plan.number) & (
        col(turn_col).turn == block % plan.n_turns
    )
    return (
        shuffled.filter(col(offset_col) < plan.quota)
        .withColumn(epoch_col, explode(sequence(lit(0), n_epochs - 1)))
        .join(broadcast(slot_lookup), join_condition)
        .withColumns(
            {
                "position": slot * block_size + start_offset % block_size,
                "epoch": col(epoch_col),
                "block": block,
                "release": _release_time(block, plan.n_turns, plan.period),
                "deadline": _deadline(block, plan.n_turns, plan.period),
                "slot": slot,
                "weight": plan.n_turns / plan.period,
            }
        )
        .drop(plan_col, turn_col, offset_col, epoch_col)
    )


def _allocate_turns(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return a single row with the sorted `sources` and their turns per period, `shares`."""
    source_sizes = docs.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum(settings.size_of_row()).alias("total")
    )
    valid_weights = (
        weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
        .groupBy(col("source").alias("weighted"))
        .agg(F.sum("weight").alias("weight"))
    )
    joined = source_sizes.join(valid_weights, col("source").eqNullSafe(col("weighted")))
    sources = checkpoint(joined.drop("weighted"))
    if sources.count() > settings.resolution:
        raise ValueError("there are more sources than the resolution has turns for")

    def compute_share(source: Column) -> Column:
        exact_share = source.weight / col("total_weight") * settings.resolution
        return greatest(F.round(exact_share), lit(1)).cast("bigint")

    return sources.agg(
        sort_array(collect_list(struct(*sources.columns))).alias("sources"),
        F.sum("weight").alias("total_weight"),
    ).select("sources", transform("sources", compute_share).alias("shares"))


def _build_schedule(shares: DataFrame) -> DataFrame:
    """Schedule one period, returning a row per `slot` with its source and that source's `turn`.

    Rounding adds at most one turn per source, so there are at most 2 * `resolution` rows.
    """
    period = col("period")

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_deadline_if_released(block: Column, n_turns: Column) -> Column:
            return when(
                _release_time(block, n_turns, period) <= slot,
                _deadline(block, n_turns, period),
            )

        def argmin(deadlines: Column) -> Column:
            return (array_position(deadlines, array_min(deadlines)) - 1).cast("int")

        def record_turn(source_index: Column) -> Column:
            turn_counts = transform(
                state.done, lambda n, i: n + (i == source_index).cast("int")
            )
            turn = struct(
                source_index.alias("number"), state.done[source_index].alias("turn")
            )
            return struct(
                turn_counts.alias("done"),
                concat(state.taken, array(turn)).alias("taken"),
            )

        return evaluate_once(
            evaluate_once(
                zip_with(state.done, "shares", get_deadline_if_released), argmin
            ),
            record_turn,
        )

    initial_state = struct(
        array_repeat(lit(0).cast("bigint"), F.size("shares")).alias("done"),
        array().cast("array<struct<number: int, turn: bigint>>").alias("taken"),
    )
    schedule = aggregate(sequence(lit(0), period - 1), initial_state, assign_slot).taken
    source = col("sources")[col("col.number")]
    source_index = col("col.number")
    return checkpoint(
        shares.filter(F.size("shares") > 0)
        .withColumn(
            "period", aggregate("shares", lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
        .select("*", posexplode(schedule))
        .select(
            "col.*",
            col("pos").alias("slot"),
            "period",
            col("shares")[source_index].alias("n_turns"),
            *[source[name].alias(name) for name in ("source", "n_docs", "total")],
        )
    )


def _compute_quotas(schedule: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per source with its `quota`, the total size it contributes to the stream."""
    total_size = col("total")
    n_turns = col("n_turns")
    period = col("period")
    n_blocks = _ceil_div(total_size, lit(settings.block_size))

    def get_block_slots(block: Column) -> DataFrame:
        slot = _div(block, n_turns) * period + col("slot")
        return schedule.filter(col("turn") == block % n_turns).select(
            slot.alias("slot")
        )

    if settings.repeat:
        end_slot = get_block_slots(n_blocks - 1).agg(F.max("slot") + 1).first()[0]
    else:
        end_slot = get_block_slots(n_blocks).agg(F.min("slot")).first()[0]
    quota = (
        F.sum(_ceil_div((end_slot or 0) - col("slot"), period)) * settings.block_size
    )
    return checkpoint(
        schedule.groupBy(
            "number", "source", "n_docs", "total", "n_turns", "period"
        ).agg((quota if settings.repeat else least(quota, total_size)).alias("quota"))
    )


def _release_time(block: Column, n_turns: Column, period: Column) -> Column:
    return _div(block * period, n_turns)


def _deadline(block: Column, n_turns: Column, period: Column) -> Column:
    return _ceil_div((block + 1) * period, n_turns)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)
