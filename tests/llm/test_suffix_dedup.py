"""Removed bytes against a plain scan that remembers every window."""

import random

import pytest

from tideway.llm import suffix_dedup


def _plain(texts, length):
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            window = data[at: at + length]
            if window in seen:
                gone[at: at + length] = [True] * length
            seen.add(window)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[key] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("length,seed", [(100, 1), (20, 2)])
def test_matches_a_plain_scan(spark, length, seed):
    rng = random.Random(seed)
    words = ["ka", "lomi", "rütes", "soba", "nefin", "gul", "hapjet", "kim", "o"]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(30) for _ in range(6)]
    made = [some(40)]
    for _ in range(300):
        kind = rng.randrange(6)
        text = some(rng.randrange(1, 80)) + rng.choice(passages) + some(rng.randrange(1, 40))
        if kind >= 4:  # an exact or an edited copy
            text = rng.choice(made)
            at = rng.randrange(len(text) + 1)
            text = text if kind == 4 else text[:at] + "x" + text[at + rng.randrange(3):]
        made.append(text)
    texts = dict(zip(rng.sample(range(1000), len(made)), made))
    texts |= {2000: None, 2001: "", 2002: "a" * 1000, 2003: "ab" * 300, 2004: "a" * 99, 2005: "a" * 100, 2006: some(5000)}
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, n_bytes int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(df, length).collect()}
    want = _plain(texts, length)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()} and got == want
    assert suffix_dedup.remove_repeats(df.limit(0), length).count() == 0


def test_common_anchors_are_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line = some(60)
    texts = {n: some(rng.randrange(80, 120)) + line + rng.choice(["", "the same end of many texts " * 3]) + some(100) for n in range(400)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    sort, largest = suffix_dedup._sorted_contexts, spark.sparkContext.accumulator(0)

    def counted(length):
        def found(batches):
            seen = {}
            for batch in batches:
                for anchor in batch.column(0).to_pylist():
                    seen[anchor] = seen.get(anchor, 0) + 1
                yield from sort(length)(iter([batch]))
            largest.add(sum(n > 50 for n in seen.values()))
        return found

    monkeypatch.setattr(suffix_dedup, "_sorted_contexts", counted)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(df, most=50).collect()}
    assert got == _plain(texts, 100) and sum(n for _, n, *_ in got.values()) > 0
    assert largest.value == 0
