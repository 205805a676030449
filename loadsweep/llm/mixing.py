"""Mixing sources to target weights by capped water-filling, in built-in expressions only.

Each source gets a share of the budget by its weight, but no more than `max_epochs` passes over it. The target is
met by repeating all of its documents a whole number of times, and a seeded sample of them once more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.frames import broadcast_if_small, skew_join
from loadsweep.llm.joins import (
    join_as_struct,
    join_summary_as_struct,
    unique_column_name,
)
from loadsweep.operators.ordering import number_rows
from loadsweep.session import materialize, apply_tuning_defaults

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` to a table with one row per `source` and its `source_size`."""

# A source's documents are summed in 2^12 ranges of their draws, and only one range is ever sorted.
_RANGE_BITS = 12
# A *lot* is a source's rows with one draw. It is heavy above this share of the source, so under a hundred are.
_HEAVY_SHARE = 0.01
_FIRST_DRAW, _LAST_DRAW = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MixConfig:
    """What to mix: the sources' `weights`, and the size of the result as a multiple, `budget`, of the corpus."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )

    def draw(self, id_col: str) -> Column:
        """A document's place in the seeded order in which its source is sampled: by its id, else by its whole row."""
        return F.xxhash64(
            F.lit(self.seed),
            id_col,
            F.when(F.isnull(id_col), F.struct("*").cast("string")),
        )


def listed_weights(table: DataFrame) -> WeightFunction:
    """Take weights from a table of `source` and `weight`. Repeats add up, and a source that is not listed gets none."""
    totals = table.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: skew_join(sources, totals, ["source"], "left")


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights of `cycle` out again and again to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            [],
            ["unnamed", "source"],
            "place",
        )
        turn = ((F.col("place") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in cycle])[turn]
        )

    return weigh


def compute_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add `weight` and `target` to one row per `source` with its `source_size`.

    Sources that the current level would take beyond their cap are clamped, and the rest of the budget is shared
    among the others, until no more are clamped. A budget beyond all caps is left unspent.
    """
    weighted = mix.weights(sources).selectExpr(
        "source", "source_size", "greatest(double(weight), 0D) AS weight"
    )
    weighted = materialize(weighted)
    weight = F.col("weight")
    cap = F.col("source_size") * float(mix.max_epochs)
    level, clamped_before = 0.0, None
    while True:
        over = weight * level > cap
        clamped, spent, free_weight, corpus_size = weighted.select(
            F.count_if(over),
            F.sum(F.when(over, cap)),
            F.sum(F.when(~over, weight)),
            F.sum("source_size"),
        ).first()
        if clamped == clamped_before or not free_weight:
            return weighted.withColumn("target", F.least(weight * level, cap))
        clamped_before = clamped
        level = max(level, (mix.budget * corpus_size - (spent or 0)) / free_weight)


def _reassign_heavy_draws(lots: DataFrame, remainders: DataFrame) -> DataFrame:
    """Per source, the `moves` that give its heavy lots a new draw: at the very front if sampled, else at the very end.

    In the middle of the order, one that does not fit would leave a gap that no single document can close. So they are
    decided first, the largest first, with the chance that any document has, unless only one choice can meet the target.
    """

    def state(wanted: Column, undecided: Column, moves: Column) -> Column:
        return F.struct(
            wanted.alias("wanted"), undecided.alias("undecided"), moves.alias("moves")
        )

    def decide(so_far: Column, lot: Column) -> Column:
        wanted = so_far["wanted"]
        others = so_far["undecided"] - lot["size"]
        moves = so_far["moves"]
        excess = F.greatest(lot["size"] - wanted, F.lit(0))
        lack = F.greatest(wanted - others, F.lit(0))
        lucky = (lot["draw"] / 2.0**64 + 0.5) * so_far["undecided"] < wanted
        taken = F.when(excess == lack, lucky).otherwise(excess < lack)
        place = F.when(taken, _FIRST_DRAW + F.size(moves)).otherwise(
            _LAST_DRAW - F.size(moves)
        )
        still_wanted = F.when(taken, wanted - lot["size"]).otherwise(wanted)
        return state(
            still_wanted, others, F.map_concat(moves, F.create_map(lot["draw"], place))
        )

    heavy = skew_join(lots, remainders, ["source"]).filter(
        F.col("size") > _HEAVY_SHARE * F.col("source_size")
    )
    largest_first = F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False)
    listed = heavy.groupBy("source", "source_size", "remainder").agg(
        largest_first.alias("lots")
    )
    start = state(
        F.col("remainder"),
        F.col("source_size").cast("double"),
        F.create_map().cast("map<bigint, bigint>"),
    )
    return listed.select(
        "source", F.aggregate("lots", start, decide)["moves"].alias("moves")
    )


def _adjusted_draw(draw: Column, plan: Column) -> Column:
    return F.coalesce(F.try_element_at(plan["moves"], draw), draw)


def _find_remainder_cutoff(parts: DataFrame, order: str) -> DataFrame:
    """Spend each source's `remainder` on its parts in order; keep the first that does not fit, with what is left."""
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col(
        "size"
    )
    return parts.withColumn("remainder", F.col("remainder") - earlier).filter(
        "remainder >= 0 AND remainder < size"
    )


def _plan_fractional_epochs(lots: DataFrame, remainders: DataFrame) -> DataFrame:
    """Per source, the documents that make up its `remainder`: those drawn below `stop_draw`, and `closing_draw`.

    Coin flips would miss the target of a source with a few long documents by far. So documents are taken in the
    order of their draws while they fit, and then the one of the others that best closes the gap.
    """
    lots = lots.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    ranges = lots.groupBy("source", "range").agg(F.sum("size").alias("size"))
    last_range = _find_remainder_cutoff(
        skew_join(ranges, remainders, ["source"]), "range"
    ).drop("size")
    stops = _find_remainder_cutoff(
        skew_join(lots, last_range, ["source", "range"]), "draw"
    )
    others, stop = join_summary_as_struct(
        lots, stops.select("source", "draw", "remainder"), {"source": F.col("source")}
    )
    gap = F.col(stop)["remainder"]
    stop_draw = F.col(stop)["draw"]
    miss = F.abs(F.col("size") - gap)
    closest = F.min(F.when(miss < gap, F.struct(miss, "draw")))
    return (
        others.filter(F.col("draw") >= stop_draw)
        .groupBy("source")
        .agg(F.min(stop_draw).alias("stop_draw"), closest["draw"].alias("closing_draw"))
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    mix: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per source: its `source_targets`, `whole_epochs`, and the draws that mark its fractional epoch."""
    apply_tuning_defaults(docs.sparkSession)
    lots = docs.select(
        F.col(source_col).alias("source"),
        mix.draw(id_col).alias("draw"),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    lots = materialize(lots.groupBy("source", "draw").agg(F.sum("size").alias("size")))
    sources = materialize(
        lots.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(sources, mix).withColumn(
        "whole_epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "source", "source_size", "target - whole_epochs * source_size AS remainder"
    )
    remainders = remainders.filter("remainder > 0")
    moves = broadcast_if_small(_reassign_heavy_draws(lots, remainders))
    lots, match = join_as_struct(lots, moves, {"source": F.col("source")})
    lots = lots.withColumn("draw", _adjusted_draw(F.col("draw"), F.col(match))).drop(
        match
    )
    epochs = _plan_fractional_epochs(lots, remainders.drop("source_size"))
    return skew_join(
        skew_join(targets, moves, ["source"], "left"), epochs, ["source"], "left"
    )


def with_copy_counts(
    docs: DataFrame,
    size: Column,
    mix: MixConfig,
    output_col: str = "mix",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a struct of the document's `copies` in the mix and its source's `source_size`, `weight` and `target`.

    The result depends only on the ids, sizes and seed; a row without an id is known by its content. A null or negative
    size counts as 0, null is a source like any other, and a source of size 0 gets no copies. Rows that share an id and
    source all count and get the same number of copies. A very long document is never cut, and the others make up for
    it. No documents give no rows. A column named like the output is replaced.
    """
    sources = plan_mix(docs, size, mix, source_col, id_col)
    drawn = unique_column_name(docs, "_draw")
    rows = docs.select("*", mix.draw(id_col).alias(drawn))
    planned, name = join_summary_as_struct(rows, sources, {"source": F.col(source_col)})
    plan = F.col(name)
    draw = _adjusted_draw(F.col(drawn), plan)
    sampled = F.when(
        (draw < plan["stop_draw"]) | (draw == plan["closing_draw"]), 1
    ).otherwise(0)
    facts = [plan[fact].alias(fact) for fact in ("source_size", "weight", "target")]
    copies = (plan["whole_epochs"] + sampled).alias("copies")
    return planned.withColumn(output_col, F.struct(copies, *facts)).drop(name, drawn)


def mix_sources(
    docs: DataFrame, size: Column, mix: MixConfig, **columns: str
) -> DataFrame:
    """The mix itself: every row of `docs`, unchanged, as often as `with_copies` says."""
    name = unique_column_name(docs, "_mix")
    repeats = F.array_repeat(F.lit(0), F.col(name)["copies"].cast("int"))
    return (
        with_copy_counts(docs, size, mix, name, **columns)
        .withColumn(name, F.explode(repeats))
        .drop(name)
    )
