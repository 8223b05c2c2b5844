"""Sample a weighted mixture of sources using only DataFrame operations.

A token budget is allocated top-down over a domain, language and source hierarchy. Siblings split their parent's
budget by weight. A node's shortfall is redistributed to its siblings first, and goes to the parent's siblings only
once they are all at capacity. Each leaf then samples its documents in epochs, each in a new seeded random order,
until its budget is met.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.columns import unpack_row, pack_row
from tillhouse.operators.relational import broadcast_if_small
from tillhouse.sources.folders import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

_SAMPLE_KEY_RANGE = 1 << 62


@dataclass(frozen=True)
class MixtureConfig:
    """Weights, token budget and sampling settings for a data mixture.

    ``domains`` maps sources to domains. Unmapped sources get the domain ``unknown``, which also stands in for a
    null language or source. A node's weight relative to its siblings is looked up by path, such as ``web/en``,
    then by name, and defaults to 1. A weight of 0 excludes the subtree.

    The budget is ``total_tokens`` if set, otherwise ``share`` times the corpus token count. Each document is sampled
    at most ``max_epochs`` times, so the mixture can fall short of the budget if the corpus is too small.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        weights = chain(
            self.domain_weights.values(),
            self.lang_weights.values(),
            self.source_weights.values(),
        )
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.total_tokens or 0, self.share)
        ):
            raise ValueError("weights and budgets must be finite and not negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be 1 at least")

    def weight(self, depth: int) -> Column:
        weights = (self.domain_weights, self.lang_weights, self.source_weights)[
            depth - 1
        ]
        weights = {name: float(weight) for name, weight in weights.items()}
        path = concat_ws("/", *LEVELS[:depth])
        name = col(LEVELS[depth - 1])
        return coalesce(_look_up(weights, path), _look_up(weights, name), lit(1.0))

    def draw(self, epoch: Column) -> Column:
        """Return a document's pseudorandom sample key for ``epoch``, in ``[0, _SAMPLE_KEY_RANGE)``."""
        return shiftrightunsigned(
            xxhash64(lit(self.seed), epoch.cast("long"), "identity"), 2
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` it is sampled in, with that epoch's sample key as ``draw``.

    ``tokens`` is a row's token count, by default the word count of ``text``. The document that reaches a leaf's
    budget is not truncated. Rows with no tokens are dropped. Rows with the same ``doc_id`` and ``text`` share a
    sample key and are sampled together. Existing ``epoch`` and ``draw`` columns are overwritten.

    Documents are filtered against a sampling plan with one row per leaf. No text is shuffled unless the plan is
    too large to broadcast.
    """
    df = _with_hierarchy(docs, config, tokens)
    doc_sizes = materialize(df.drop("row")).filter("tokens > 0")
    leaves = _allocate_budgets(doc_sizes, config).filter("budget > 0")
    leaves = materialize(
        leaves.selectExpr(
            *LEVELS, "docs", "budget div supply AS epochs", "budget % supply AS rest"
        )
    )
    num_leaves = leaves.count()
    cutoffs = _find_sampling_cutoffs(doc_sizes, leaves, num_leaves, config)
    plan = materialize(
        leaves.select(*LEVELS, "epochs").join(cutoffs, list(LEVELS), "left")
    )

    in_partial_epoch = (config.draw(col("epochs")) <= col("last_draw")).eqNullSafe(True)
    num_epochs = (col("epochs") + in_partial_epoch.cast("long")).cast("int")
    has_tokens = col("row.text").rlike(r"\S") if tokens is None else col("tokens") > 0
    sampled = df.join(broadcast_if_small(plan, num_leaves), list(LEVELS)).filter(
        (num_epochs > 0) & has_tokens
    )
    sampled = sampled.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
    return unpack_row(
        sampled.withColumn("draw", config.draw(col("epoch"))), "epoch", "draw"
    )


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``docs`` count, available tokens (``supply``) and ``budget`` for :func:`sample_mixture`."""
    return _allocate_budgets(
        materialize(_with_hierarchy(docs, config, tokens).drop("row")).filter(
            "tokens > 0"
        ),
        config,
    )


def _look_up(mapping: Mapping, key: Column) -> Column:
    return (
        try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)
        if mapping
        else lit(None)
    )


def lookup_domain(source: Column, config: MixtureConfig) -> Column:
    return coalesce(_look_up(config.domains, source), lit(UNKNOWN))


def _with_hierarchy(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    return pack_row(
        docs,
        domain=lookup_domain(col("source"), config),
        lang=coalesce("lang", lit(UNKNOWN)),
        source=coalesce("source", lit(UNKNOWN)),
        identity=xxhash64("doc_id", "text"),
        tokens=word_count("text") if tokens is None else tokens.cast("long"),
    )


def _allocate_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        count("*").alias("docs"), F.sum("tokens").alias("supply")
    )
    is_included = least(*(config.weight(depth) for depth in (1, 2, 3))) > 0
    leaves = materialize(
        leaves.withColumn(
            "capacity", when(is_included, col("supply") * config.max_epochs)
        )
    )
    total = config.total_tokens
    if total is None:
        total = round(config.share * (leaves.agg(F.sum("supply")).first()[0] or 0))

    parents = None
    for depth in (1, 2, 3):
        keys = list(LEVELS[: depth - 1])
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(*LEVELS[:depth])
            .agg(F.sum("capacity").alias("capacity"))
        )
        nodes = (
            nodes.join(parents, keys)
            if keys
            else nodes.withColumn("budget", lit(total).cast("long"))
        )
        parents = _allocate_child_budgets(
            nodes.withColumn("weight", config.weight(depth)), keys, LEVELS[depth - 1]
        )
    allocated = leaves.join(parents, list(LEVELS), "left")
    return allocated.select(
        *LEVELS, "docs", "supply", coalesce("budget", lit(0)).alias("budget")
    )


def _allocate_child_budgets(
    df: DataFrame, parent_keys: list[str], key: str
) -> DataFrame:
    """Split the parent's ``budget`` by water-filling: each child gets min(capacity, weight * level) for a shared level.

    Children are sorted by capacity / weight. Each gives a candidate level, assuming earlier children are saturated
    and the others split the remainder. The highest candidate spends the budget. Running totals are rounded instead
    of individual shares, so the integer budgets sum exactly. Windows hold one row per child, never per document.
    """
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    siblings = Window.partitionBy(*parent_keys, "budget")
    asc_window = siblings.orderBy(capacity / weight, key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    desc_window = siblings.orderBy(desc(capacity / weight), desc(key)).rowsBetween(
        Window.unboundedPreceding, 0
    )

    remaining_budget = budget - (F.sum(capacity).over(asc_window) - capacity)
    df = df.withColumn("level", remaining_budget / F.sum(weight).over(desc_window))
    df = df.withColumn("dry", capacity / weight <= F.max("level").over(siblings))
    df = df.withColumns(
        {
            "rest": budget
            - F.sum(when(col("dry"), capacity).otherwise(0)).over(siblings),
            "so_far": F.sum(when(~col("dry"), weight).otherwise(0)).over(asc_window),
        }
    )
    running_total = F.round(
        col("rest") * try_divide("so_far", F.max("so_far").over(siblings))
    ).cast("long")
    df = df.withColumn("given", running_total)
    share = col("given") - lag("given", default=0).over(
        siblings.orderBy(capacity / weight, key)
    )
    return df.select(
        *parent_keys,
        key,
        when(col("dry"), capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, num_leaves: int, config: MixtureConfig
) -> DataFrame:
    """For each leaf with a partial epoch, find the sample key at which the running token total reaches ``rest``.

    A leaf of n documents is split into sqrt(n) buckets by key range. The running total is computed over buckets, then
    over the documents in the bucket containing the cutoff, so no window holds much more than sqrt(n) rows.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy(*LEVELS, "rest", order_col).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy(*LEVELS).orderBy(order_col)
        ) - col("tokens")
        totals = totals.withColumn("rest", col("rest") - preceding_tokens)
        return totals.filter("rest > 0 AND rest <= tokens").select(
            *LEVELS, order_col, "rest"
        )

    keyed = doc_sizes.join(
        broadcast_if_small(leaves.filter("rest > 0"), num_leaves), list(LEVELS)
    )
    keyed = keyed.withColumn("last_draw", config.draw(col("epochs")))
    keyed = keyed.withColumn(
        "stretch", expr(f"last_draw div ({_SAMPLE_KEY_RANGE} div ceil(sqrt(docs)))")
    )
    cutoff_buckets = broadcast_if_small(
        materialize(find_cutoff(keyed, "stretch")), num_leaves
    )
    return find_cutoff(
        keyed.drop("rest").join(cutoff_buckets, [*LEVELS, "stretch"]), "last_draw"
    ).drop("rest")
