"""Mix sources to target weights by balanced sampling with the cube method.

A source that needs more or fewer words than it has takes each of its
documents a whole number of times plus, with a probability, once more.  The
cube method rounds these probabilities to 0 or 1 while it keeps the number of
documents and the number of words that they promise.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tideway.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task rounds at a time.
BLOCK = 4096
_SURE = 1e-9


def count_words(text: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _stratum(source: str) -> Column:
    """A text that sorts as the source does, nulls last, and is never null."""
    name = F.col(source).cast("string")
    return F.when(name.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), name))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source should give: (stratum, source_size, target).

    ``sizes`` has one row per source.  Weights go round in the order of the
    sources.  Together the targets make up ``share`` times all words, as far
    as no source gives more than ``most`` times its own; what a full source
    leaves over goes to the others by weight.
    """
    number = F.row_number().over(W.orderBy("stratum")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size").cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    everything = W.partitionBy()
    before = W.orderBy(F.col("limit") / F.col("weight"), "stratum").rowsBetween(W.unboundedPreceding, -1)
    goal = F.sum("source_size").over(everything) * F.lit(float(share))
    # The level to which all others are filled if the sources that fill up first are full.
    level = ((goal - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = ranked.withColumn("level", level)
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("open", open_level).select(
        "stratum", "source_size",
        F.when(F.col("open").isNull(), F.col("limit"))
        .otherwise(F.least(F.col("limit"), F.col("open") * F.col("weight"))).alias("target"))


def round_balanced(chance: list[float], size: list[float], seed: str, last: bool) -> list[float]:
    """Move probabilities to 0 or 1 and keep their sum and their size-weighted sum.

    Three open documents always allow a move that changes neither sum; it goes
    on until one of them reaches 0 or 1.  The direction is drawn so that every
    expectation stays.  At most two documents remain open.  With ``last`` they
    are settled too, by the choice whose words come nearest to the sum.
    """
    draw = random.Random(seed).random
    chance, open_ = list(chance), []
    for new in range(len(chance)):
        if not _SURE < chance[new] < 1 - _SURE:
            chance[new] = float(round(chance[new]))
            continue
        open_.append(new)
        while len(open_) == 3:
            i, j, k = open_
            way = (size[k] - size[j], size[i] - size[k], size[j] - size[i])
            if not any(way):
                way = (1.0, -1.0, 0.0)
            ahead = min(((1 - chance[x]) if w > 0 else -chance[x]) / w for x, w in zip(open_, way) if w)
            back = min((chance[x] if w > 0 else chance[x] - 1) / w for x, w in zip(open_, way) if w)
            step = ahead if draw() * (ahead + back) < back else -back
            for x, w in zip(open_, way):
                chance[x] += step * w
            for x in open_:
                if not _SURE < chance[x] < 1 - _SURE:
                    chance[x] = float(round(chance[x]))
            open_ = [x for x in open_ if 0 < chance[x] < 1]
    if last and open_:
        aim = sum(chance[x] * size[x] for x in open_)
        count = sum(chance[x] for x in open_)
        choices = [[c >> n & 1 for n in range(len(open_))] for c in range(1 << len(open_))]
        best = min(choices, key=lambda c: (abs(sum(b * size[x] for b, x in zip(c, open_)) - aim), abs(sum(c) - count), c))
        for x, b in zip(open_, best):
            chance[x] = float(b)
    return chance


def _rounded(last: bool):
    def one(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["spread", "size"], kind="stable")
        seed = f"{part['stratum'].iloc[0]}:{part['spread'].iloc[0]}:{len(part)}"
        return part.assign(chance=round_balanced(part["chance"].tolist(), part["size"].astype(float).tolist(), seed, last))

    return one


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, key: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: (key, size, source_size, target, copies).

    One row per distinct key of a source; repeated keys are decided together
    and ``size`` is the words of all their rows.  A document is taken at most
    ``most`` times, rounded up.  The choice follows from the data alone, so
    reruns agree.  Null keys form one unit of their source, a null source is a
    source, and an empty table gives no rows.  Blocks of at most a few
    thousand documents are rounded apart; what each leaves open, two documents
    at most, meets in the next round, so no source has to fit in a task.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    units = docs.select(F.col(key).alias("key"), _stratum(source).alias("stratum"), count_words(text).alias("size"))
    units = units.groupBy("key", "stratum").agg(F.sum("size").alias("size")).checkpoint()
    sizes = units.groupBy("stratum").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(sizes, weights, share, most).join(sizes.select("stratum", "units"), "stratum").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ready = (units.join(targets, "stratum")
             .withColumn("whole", F.floor(rate + _SURE)).withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
             .withColumn("spread", F.xxhash64("key", "stratum")))
    columns = ["key", "stratum", "size", "source_size", "target", "whole", "chance", "spread", "units"]
    left, settled = ready.select(*columns), []
    largest = targets.agg(F.max("units")).first()[0] or 0
    turn = 0
    while True:
        last = largest <= BLOCK
        blocks = F.ceil(F.col("units") / F.lit(BLOCK / 2 if not last else float(BLOCK)))
        block = F.pmod(F.xxhash64("spread", F.lit(turn)), F.greatest(blocks, F.lit(1)))
        # Dealt by block, too: the join above may have left all rows of a source in one task.
        done = (left.withColumn("block", F.lit(0).cast("long") if last else block).repartition("stratum", "block").groupBy("stratum", "block")
                .applyInPandas(_rounded(last), left.withColumn("block", block).schema).drop("block").checkpoint())
        settled.append(done.filter("chance = 0 or chance = 1"))
        if last:
            break
        left = done.filter("chance > 0 and chance < 1")
        count = left.groupBy("stratum").agg(F.count("*").alias("units"))
        left = left.drop("units").join(count, "stratum").select(*columns).checkpoint()
        largest = left.agg(F.max("units")).first()[0] or 0
        turn += 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select(F.col("key").alias(key), "stratum", "size", "source_size", "target",
                      (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as the plan takes it."""
    wanted = plan.filter("copies > 0").select(F.col(key).alias("_key"), F.col("stratum").alias("_stratum"), "copies")
    joined = docs.withColumn("_s", _stratum(source)).join(
        wanted.withColumnRenamed("copies", "_copies"), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_s") == F.col("_stratum")))
    return (joined.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))
