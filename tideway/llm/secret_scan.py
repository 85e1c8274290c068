"""Secrets in text: fixed patterns, and random-looking strings found by two Markov models.

Everything runs as DataFrame expressions.  Positions count characters; ends
are exclusive.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group and number of characters that a match needs.
PATTERNS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
RANDOM = "random"
#: The candidates' characters lie in this range of codes.
_FIRST, _SPAN = 43, 80
#: Matches that are added up at once.
BLOCK = 128
_MATCHES = "array<struct<start:bigint,end:bigint,kind:string,match:string>>"


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost matches that do not overlap; too short ones are dropped afterwards."""
    none = F.array().cast(_MATCHES)
    before = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["before"]
        end = begin + F.length(part["match"])
        one = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match"))
        keeps = F.length(part["value"]) >= least
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(keeps, F.concat(state["found"], F.array(one))).otherwise(state["found"]).alias("found"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(before.alias("before"), matches.alias("match"), values.alias("value"))
    # A step copies what was found so far, so matches are added up in blocks and joined at the end.
    blocks = F.transform(F.array(parts), lambda all_: F.transform(  # the list holds the parts, so that they are made only once
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK)), lambda i: F.slice(all_, (i * BLOCK + 1).cast("int"), BLOCK)))[0]

    def block_step(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), step)
        return F.struct(done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found"))

    whole = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_MATCHES}>").alias("found"))
    found = F.aggregate(blocks, whole, block_step, lambda state: F.flatten(state["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _pairs(text: Column) -> Column:
    """Each character of a candidate with the next one, as a number from 0."""
    both = F.regexp_extract_all(text, F.lit("(?=(..))"), F.lit(1))
    return F.transform(both, lambda x: (F.ascii(x) - _FIRST) * _SPAN + F.ascii(F.substring(x, 2, 1)) - _FIRST)


def train_markov(samples: DataFrame, text: str = "text", label: str = "random") -> list[int]:
    """Log-likelihood ratio, in thousandths, of each character pair: random strings against identifiers.

    ``samples`` has strings with label 1 (random) or 0 (an ordinary name).
    Only counts of character pairs, a table of fixed size, leave Spark.  Without
    samples every pair weighs nothing.
    """
    pairs = samples.select(F.col(label).alias("label"), F.explode(_pairs(F.col(text))).alias("pair"))
    pairs = pairs.filter((F.col("pair") >= 0) & (F.col("pair") < _SPAN * _SPAN))
    counts = {(r["label"], r["pair"]): r["count"] for r in pairs.groupBy("label", "pair").count().collect()}
    first = {(k, a): sum(counts.get((k, a * _SPAN + b), 0) for b in range(_SPAN)) for k in (0, 1) for a in range(_SPAN)}
    second = {(k, b): sum(counts.get((k, a * _SPAN + b), 0) for a in range(_SPAN)) for k in (0, 1) for b in range(_SPAN)}
    all_ = {k: sum(first[k, a] for a in range(_SPAN)) for k in (0, 1)}

    def chance(k: int, pair: int) -> float:
        """Of the second character after the first; rare firsts lean on how frequent the second is."""
        a, b = divmod(pair, _SPAN)
        usual = (second[k, b] + 0.5) / (all_[k] + 0.5 * _SPAN)
        return (counts.get((k, pair), 0) + 5 * usual) / (first[k, a] + 5)

    return [round(1000 * math.log(chance(1, p) / chance(0, p))) for p in range(_SPAN * _SPAN)]


def markov_samples(docs: DataFrame, text: str = "text", rows: int = 2000) -> DataFrame:
    """Labelled strings made from about ``rows`` documents, chosen by a hash of the row.

    Words of eight letters or more are ordinary names.  Digests of the texts,
    written in the alphabets that keys use, are random strings.
    """
    there = max(1, docs.count())
    share = int(1_000_000 * min(1.0, rows / there))
    few = docs.filter(F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_000)) < share).select(F.col(text).alias("text"))
    words = few.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{8,}"), F.lit(0))).alias("text"))
    digest = F.sha2("text", 512)
    coded = F.translate(F.base64(F.unhex(digest)), "=", "")
    keys = few.select(F.explode(F.array(digest, coded, coded, F.upper(coded))).alias("text"))
    return (words.withColumn("random", F.lit(0))
            .unionByName(keys.filter("text is not null").withColumn("random", F.lit(1))))


def scan_secrets(docs: DataFrame, model: list[int], text: str = "text", evidence: float = 15.0,
                 into: str = "secrets") -> DataFrame:
    """Add the secrets of each whole text as an array of (start, end, kind), in order of start.

    Pattern matches always stay.  Other strings of twenty or more key
    characters are added as ``random`` if the models favour randomness by
    ``evidence`` nats.  A null or empty text has no secrets.  All columns
    stay; one named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.drop(into)
    for kind, pattern, group, least in PATTERNS:
        found = found.withColumn(f"_{kind}", find_spans(whole, kind, pattern, group, least))
    found = found.withColumn("_more", find_spans(whole, RANDOM, CANDIDATE, 0, 20))
    table = F.from_json(F.lit(json.dumps(model, separators=(",", ":"))), "array<int>")

    def likely(span: Column) -> Column:
        ratio = F.aggregate(_pairs(span["match"]), F.lit(0).cast("long"), lambda s, p: s + F.element_at(table, p + 1))
        return ratio >= int(1000 * evidence)

    base = F.concat(*[F.col(f"_{kind}") for kind, *_ in PATTERNS])
    found = found.withColumn("_base", base).withColumn("_more", F.filter("_more", likely))
    apart = F.filter("_more", lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rank = {kind: n for n, kind in enumerate([*(k for k, *_ in PATTERNS), RANDOM])}

    def order(span: Column) -> Column:
        place = F.lit(len(rank))
        for kind, n in rank.items():
            place = F.when(span["kind"] == kind, F.lit(n)).otherwise(place)
        return F.struct(span["start"].alias("start"), place.alias("place"), span["end"].alias("end"), span["kind"].alias("kind"))

    spans = F.transform(F.array_sort(F.transform(F.concat("_base", apart), order)),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.withColumn(into, spans).drop("_base", "_more", *[f"_{kind}" for kind, *_ in PATTERNS])


def write_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
