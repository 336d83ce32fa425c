"""Mixing sources to target weights under a token budget.

Sources hang in a tree, by default domain over language over source.  The
budget flows down the tree by weight.  A node that cannot fill its share, even
with every text repeated as often as allowed, passes the shortage to its
siblings in proportion to their weights, and only what a whole family cannot
take reaches the level above.  Each leaf then takes texts in seeded epochs:
every epoch is the leaf's whole text collection in a new random order, and the
last one is cut where the budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.llm.staging import stage

# The random order of an epoch is cut into this many slices, whose token sums find the place where the budget ends.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")).cast("long"), F.lit(0).cast("long"))


def weight_column(key: Column, weights: Mapping[str | None, float], parent: Sequence[str]) -> Column:
    """Weight of a node by its name.

    Names that are not listed, null included, share the weight listed under
    ``None`` evenly with such siblings; without it each of them weighs 1.
    """
    listed = {name: float(weight) for name, weight in weights.items() if name is not None}
    choice = reduce(lambda c, kv: c.when(key == kv[0], kv[1]), listed.items(), F.when(F.lit(False), 0.0))
    if None not in weights:
        return choice.otherwise(1.0)
    unlisted = F.when(F.coalesce(key.isin(*listed), F.lit(False)), 0).otherwise(1)
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    return choice.otherwise(F.lit(float(weights[None])) / F.greatest(F.sum(unlisted).over(family), F.lit(1)))


def may_be_used(key: Column, weights: Mapping[str | None, float]) -> Column:
    """Whether a node of this name weighs anything, whatever its siblings are."""
    listed = [name for name in weights if name is not None]
    barred = F.coalesce(key.isin([n for n in listed if not weights[n]]), F.lit(False))
    if weights.get(None, 1):
        return ~barred
    return F.coalesce(key.isin(listed), F.lit(False)) & ~barred


def share_out(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split ``parent_budget`` among siblings by ``weight``, none above its ``capacity``; adds ``budget``.

    Siblings fill up in the order of capacity per weight.  The first that is
    not filled sets the rate per weight that all later ones get, so the
    shortage of the filled ones is spread over them by weight.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy("_ratio", "_tie")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rated = (children.where("weight > 0 and capacity > 0")
             .withColumn("_ratio", F.col("capacity") / F.col("weight"))
             .withColumn("_tie", F.xxhash64(*children.columns))
             .withColumn("_rate", (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
                         / F.sum("weight").over(after)))
    level = F.max(F.when(F.col("_ratio") > F.col("_rate"), F.col("_rate"))).over(family)
    return (rated.withColumn("_level", level)
            .withColumn("budget", F.when(F.col("_level").isNull(), F.col("capacity"))
                        .otherwise(F.least("capacity", F.col("weight") * F.col("_level"))))
            .drop("_ratio", "_tie", "_rate", "_level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str | None, float]],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """Token budget of every leaf.

    ``leaves`` has the ``levels`` columns and ``tokens``.  ``weights`` gives a
    weight per node name for each level, and under ``None`` what all unlisted
    names of a family weigh together (each weighs 1 without it).  The whole
    budget is ``budget_share`` of all tokens.  Returns the levels, ``tokens``
    and ``budget``, for leaves with tokens and a weight above zero.
    """
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * float(budget_share)
    # What weighs nothing must not count as capacity of the nodes above it.
    usable = reduce(lambda a, b: a & b, [may_be_used(F.col(n), w) for n, w in zip(levels, weights, strict=True)])
    rows = leaves.where(usable).withColumn("capacity", F.col("tokens") * float(max_epochs))
    budgets = None
    for depth, name in enumerate(levels):
        keys = list(levels[:depth + 1])
        nodes = rows.groupBy(*keys).agg(F.sum("capacity").alias("capacity")) \
            .withColumn("weight", weight_column(F.col(name), weights[depth], keys[:-1]))
        if depth:
            nodes = _join_nulls(nodes, budgets, keys[:-1])
        else:
            nodes = nodes.withColumn("parent_budget", F.lit(total))
        budgets = share_out(nodes, keys[:-1] or [F.lit(0)]).select(*keys, F.col("budget").alias("parent_budget"))
    return _join_nulls(rows.drop("capacity"), budgets.withColumnRenamed("parent_budget", "budget"), levels)


def _join_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which null matches null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(renamed, on).drop(*[f"_{k}" for k in keys])


def epoch_order(seed: int, epoch: Column, key: Column) -> Column:
    """Place of a text in an epoch's random order, from 0 to 2**63 - 1."""
    return F.xxhash64(F.lit(seed), epoch, key).bitwiseAND(F.lit((1 << 63) - 1))


def mix(texts: DataFrame, id_col: str, levels: Mapping[str, Column], weights: Sequence[Mapping[str | None, float]],
        tokens: Column, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0,
        place: Column | None = None) -> DataFrame:
    """How often each text enters the mixture.

    Returns ``id``, the ``levels``, ``tokens`` and ``copies`` (full epochs,
    plus one if the text lies in its leaf's cut epoch before the budget is
    met; the text on the cut is taken).  Texts with 0 copies are not
    returned, texts without tokens never enter.  A null level value is a node
    like any other.  Rows with equal ids stay separate rows with the same
    place in every epoch, unless ``place`` names what else their random order
    hangs on.
    """
    names = list(levels)
    rows = stage(texts.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in levels.items()],
                              tokens.cast("long").alias("tokens"),
                              (F.col(id_col) if place is None else place).alias("_place")).where("tokens > 0"),
                 "mixture-tokens")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = stage(leaf_budgets(leaves, names, weights, budget_share, max_epochs)
                 .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                 .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                 .select(*names, "epochs", "rest"), "mixture-budgets")
    order = epoch_order(seed, F.col("epochs"), F.col("_place"))
    placed = _join_nulls(rows, plan, names).withColumn("_order", order) \
        .withColumn("_slice", F.shiftright("_order", 63 - (SLICES.bit_length() - 1)))
    # Token sums per slice tell which slice holds the cut; only that one is ordered row by row.
    slices = placed.where("rest > 0").groupBy(*names, "_slice").agg(F.sum("tokens").alias("slice_tokens"))
    running = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("before", F.coalesce(F.sum("slice_tokens").over(running), F.lit(0)))
    cut = _join_nulls(starts, plan, names).where("before < rest and before + slice_tokens >= rest") \
        .select(*names, F.col("_slice").alias("cut_slice"), "before")
    renamed = cut.withColumnsRenamed({n: f"_{n}" for n in names})
    placed = placed.join(renamed, reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]),
                         "left").drop(*[f"_{n}" for n in names])
    whole = placed.where("cut_slice is null or _slice <> cut_slice") \
        .withColumn("extra", F.coalesce(F.col("_slice") < F.col("cut_slice"), F.lit(False)))
    inside = Window.partitionBy(*names).orderBy("_order", "id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where("_slice = cut_slice") \
        .withColumn("extra", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)) < F.col("rest"))
    return (whole.unionByName(edge)
            .withColumn("copies", (F.col("epochs") + F.col("extra").cast("int")).cast("int"))
            .where("copies > 0").select("id", *names, "tokens", "copies"))
