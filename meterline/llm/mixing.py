"""Mixing sources by temperature, realised as block permutations.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike)
and 1 (as found) and normalised. The exponent is found by bisection: the smallest one that
keeps the repetition of every source within a limit, or the one that gives a wanted
entropy. A source's documents are dealt into blocks of about equal tokens by a hash. It is
read block by block in a new random order per epoch, until its part of the budget is spent.
Where the budget ends inside a block, the matching share of that block's documents is read.

Without a budget, the smallest one is used that reads every document at least once; then
nothing is dropped and small sources repeat.

Tokens are words here; a null or empty text counts as one. A null source is a source of its
own. Documents without an id share one block per source. Repeated rows are documents of
their own. All columns of the documents are kept; ``epoch`` and ``position`` are added and
replace columns of that name.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import new_folder, stored

BLOCK_TOKENS = 1_000_000
# Exponents tried at once in each pass of the search.
TRIED = 15


def word_count(text: Column) -> Column:
    words = F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.greatest(words, F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, wanted: Callable[[float, float, float], bool], passes: int = 6) -> tuple[float, float]:
    """The smallest exponent for which ``wanted(exponent, sum of powers, entropy)`` holds, and its sum of powers.

    ``sources`` has each source's ``share``; ``wanted`` must hold from some exponent up to 1.
    Each pass sums the powers for several exponents in one aggregate and keeps the interval
    in which the answer changes, so nothing but those sums leaves the cluster.
    """
    low, high = 0.0, 1.0
    total = 1.0
    for _ in range(passes):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        power = [F.pow("share", F.lit(e)) for e in tried]
        sums = sources.agg(*(F.sum(p) for p in power), *(F.sum(p * F.log("share")) for p in power)).first()
        for k, exponent in enumerate(tried):
            entropy = math.log(sums[k]) - exponent * sums[k + len(tried)] / sums[k]
            if wanted(exponent, sums[k], entropy) or k == TRIED:
                low, high, total = tried[max(0, k - 1)], exponent, sums[k]
                break
        if high == 0:
            break
    return high, total


def mix(
    docs: DataFrame,
    repetition_limit: float | None = 2.0,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """The documents to read, once per reading: all columns, ``epoch`` (from 0) and ``position``.

    ``position`` (0 to 1) is where in the run the document's block begins; ordering by it
    interleaves the sources. Give either ``repetition_limit`` (most epochs of any source) or
    ``target_entropy`` (natural logarithm; the largest exponent is 1, the shares as found).
    A budget that no mixture can fill within the limit raises ``ValueError``. An empty table
    gives an empty result.
    """
    if (repetition_limit is None) == (target_entropy is None):
        raise ValueError("give either repetition_limit or target_entropy")
    folder = new_folder(docs.sparkSession)
    counted = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("tokens"))
    sources = stored(counted, folder)
    total, least, most = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if total is None:
        return docs.withColumns({"epoch": F.lit(0), "position": F.lit(0.0)})
    if repetition_limit is not None and (budget_tokens or total) > repetition_limit * total:
        raise ValueError(f"{budget_tokens or total} tokens can't be read from {total} within {repetition_limit} epochs")
    sources = sources.withColumn("share", F.col("tokens") / total)

    def epochs(share: float, exponent: float, powers: float) -> float:
        """How often a source is read: relative to the largest one, or within the budget."""
        if budget_tokens is None:
            return (share * total / most) ** (exponent - 1)
        return budget_tokens / total * share ** (exponent - 1) / powers

    if target_entropy is None:
        exponent, powers = find_exponent(sources, lambda e, z, _: epochs(least / total, e, z) <= repetition_limit)
    else:
        # Entropy falls as the exponent grows.
        exponent, powers = find_exponent(sources, lambda _, __, entropy: entropy <= target_entropy)
    scale = (most / total) ** (1 - exponent) if budget_tokens is None else budget_tokens / total / powers
    read = F.round(F.pow("share", F.lit(exponent - 1)) * scale, 9)
    plan = sources.select(
        F.col("source").alias("of"), read.alias("epochs"), F.ceil(F.col("tokens") / block_tokens).alias("blocks"), "tokens")
    plan = stored(plan, folder)
    return _deal(docs, plan, seed)


def _deal(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Every reading of every document by ``plan`` (``of``, ``epochs``, ``blocks``, ``tokens``)."""
    order = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.xxhash64(F.lit(seed), "epoch", b).alias("h"), b.alias("b")))
    # In each epoch a block's place is its rank by hash; blocks are alike in size, so the place times
    # the block's share of the source is where it begins.
    placed = (
        plan.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("epochs") - 1, F.lit(0)).cast("int"))))
        .select("of", "blocks", "epochs", "epoch", F.posexplode(F.array_sort(order)).alias("place", "x"))
        .select("of", "blocks", F.col("x.b").alias("block"), "epoch", (F.col("epoch") + F.col("place") / F.col("blocks")).alias("begins"), "epochs")
        .withColumn("part", F.least(F.lit(1.0), (F.col("epochs") - F.col("begins")) * F.col("blocks")))
        .where("part > 0")
    )
    readings = placed.groupBy("of", "block").agg(
        F.collect_list(F.struct("epoch", (F.col("begins") / F.col("epochs")).alias("position"), "part")).alias("readings"))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.lit(1 << 20)) / float(1 << 20)
    names = [c for c in docs.columns if c not in ("epoch", "position")]
    d, p = docs.select(*names).alias("d"), plan.select("of", "blocks").alias("p")
    blocked = d.join(p, F.col("d.source").eqNullSafe(F.col("p.of"))).select(
        F.struct(*(F.col(f"d.`{c}`") for c in names)).alias("doc"), F.col("p.of").alias("own"), F.pmod(key, F.col("p.blocks")).alias("own_block"), chance.alias("chance"))
    met = blocked.join(readings, F.col("own").eqNullSafe(F.col("of")) & (F.col("own_block") == F.col("block")))
    return met.select("doc", F.explode(F.filter("readings", lambda r: F.col("chance") < r["part"])).alias("r")).select(
        "doc.*", "r.epoch", "r.position")
