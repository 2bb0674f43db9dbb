"""Mixing sources for training: tempered shares, realised as shuffled blocks within a token budget.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are).  The exponent is the largest that reaches the wanted entropy, or
a larger one if a small source would then repeat too often.  Each source then goes through
its documents in shuffled blocks, as many passes as its weight pays for; the blocks of the last pass share what is left of the budget.

Only DataFrame functions are used.  The search for the exponent evaluates a grid of exponents at once in each round,
so the session sees one row an exponent, however many sources there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.storage import stored

GRID = 32
ROUNDS = 4
#: Times that the documents of a last pass's block are gone through to fill its budget.
FILLS = 3


def count_tokens(text: Column) -> Column:
    """Number of words of a text, 0 for a null one."""
    gaps = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), r"[ \t-\r]++[^ \t-\r]", "\u0001")
    return (F.length(gaps) - F.length(F.translate(gaps, "\u0001", ""))).cast("long")


def find_exponent(sources: DataFrame, total: int, budget: float, entropy: float, most_passes: float) -> float:
    """The largest exponent whose weights have at least ``entropy`` (as a share of the highest possible), or
    the smallest at which no source exceeds ``most_passes``, whichever is larger.

    Entropy falls and the passes of small sources fall as the exponent grows, so both
    borders are found by section: each round splits the range that holds the border.
    """
    share = F.col("tokens") / F.lit(total)

    def border(passes: bool) -> float:
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
            weight = F.pow(share, F.col("exponent"))
            rows = (
                sources.where("tokens > 0")
                .select("tokens", F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
                .groupBy("exponent")
                .agg(F.sum(weight).alias("sum"), F.sum(weight * F.log(weight)).alias("logs"), F.max(weight / F.col("tokens")).alias("most"), F.count("*").alias("n"))
                .orderBy("exponent")
                .collect()
            )
            if passes:
                fits = [r.exponent for r in rows if budget * r.most / r["sum"] <= most_passes]
                high = fits[0] if fits else 1.0
                low = max((r.exponent for r in rows if r.exponent < high), default=high)
            else:
                fits = [r.exponent for r in rows if math.log(r["sum"]) - r.logs / r["sum"] >= entropy * math.log(r.n) - 1e-12]
                low = fits[-1] if fits else 0.0
                high = min((r.exponent for r in rows if r.exponent > low), default=low)
        return high if passes else low

    return max(border(False), border(True))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    budget_share: float = 1.0,
    entropy: float = 0.97,
    most_passes: float = 4.0,
    block_docs: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """The training order: ``key``, ``source``, tokens, pass, block and place.

    Sorted by block and place it interleaves all sources.  ``budget_share`` times the corpus's
    tokens are spent at most, and each source stays within its weight's part.  A document comes once
    in every full pass of its source and at most once in the last.  Null sources
    count as one source of their own; null and empty texts have no tokens and take no budget.  Repeated
    rows are documents of their own.  Without any token the order is empty.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("given"), name.alias("source"), count_tokens(F.col(text)).alias("tokens"), F.rand(seed).alias("chance")), "document-sizes")
    sources = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "source-sizes")
    total = sources.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budget = budget_share * total
    exponent = find_exponent(sources, total, budget, entropy, most_passes) if total else 1.0
    weight = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(exponent))
    whole = sources.where("tokens > 0").agg(F.sum(weight)).first()[0] or 1.0
    plan = sources.where("tokens > 0").select(
        "source", (weight / whole * budget / F.col("tokens")).alias("passes"), F.col("tokens").alias("source_tokens"), F.ceil(F.col("docs") / block_docs).alias("blocks")
    )

    # A document's block differs from pass to pass.  The last pass takes as many blocks as its budget needs and one more.
    number = F.floor(F.col("passes") + 1e-9).cast("int")
    order = F.xxhash64("key", "chance", "pass", F.lit(seed))
    drawn = (
        sizes.join(plan, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), number)))
        .withColumn("part", F.pmod(order, F.col("blocks")))
        .withColumn("left", F.when(F.col("pass") == number, (F.col("passes") - number) * F.col("source_tokens")))
        .where("left IS NULL OR (left > 0 AND part <= ceil((passes - pass) * blocks))")
        .withColumn("order", F.xxhash64("chance", "key", "pass", F.lit(seed + 1)))
    )
    offered = drawn.where("left IS NOT NULL").groupBy("source", "pass").agg(F.sum("tokens").alias("offered"))
    block = Window.partitionBy("source", "pass", "part")
    inside = block.orderBy("order", "key")
    placed = (
        drawn.join(offered, ["source", "pass"], "left")
        .withColumn("place", F.row_number().over(inside))
        .withColumn("room", F.col("left") / F.greatest("offered", F.lit(1)) * F.sum("tokens").over(block))
        .withColumn("taken", F.col("left").isNull())
    )
    # Documents that don't fit are passed over, and those after them get what room is left.
    for _ in range(FILLS):
        fits = ~F.col("taken") & (F.col("tokens") <= F.col("room"))
        running = F.sum(F.when(fits, F.col("tokens")).otherwise(0)).over(inside.rowsBetween(Window.unboundedPreceding, 0))
        placed = placed.withColumn("now", fits & (running <= F.col("room")))
        used = F.sum(F.when(F.col("now"), F.col("tokens")).otherwise(0)).over(block)
        placed = placed.withColumn("room", F.col("room") - used).withColumn("taken", F.col("taken") | F.col("now"))
    placed = placed.where("taken")
    return placed.select(F.col("key").alias(key), F.col("given").alias(source), "tokens", "pass", F.xxhash64("source", "pass", "part", F.lit(seed)).alias("block"), "place")
