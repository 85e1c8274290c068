"""Similar documents against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from tideway.llm import ngram_join

WORDS = [a + b for a in "ka lo mi ru te so ba ne".split() for b in "dor fin gul hap jet kim".split()]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(sets[k]), top(k)) for k in texts}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = {}
    for _ in range(40):  # copies of texts of all lengths, some close to the threshold
        base = rng.choices(WORDS, k=rng.choice([3, 7, 9, 12, 40, 130, 400]))
        for _ in range(6):
            texts[len(texts)] = " ".join(_edited(rng, base, rng.randrange(0, 2 + len(base) // 40)))
    base = rng.choices(WORDS, k=90)
    for _ in range(700):  # one group that is larger than a tile
        texts[len(texts)] = "\n".join(_edited(rng, base, rng.randrange(0, 5)))
    passage = " ".join(rng.choices(WORDS, k=60))
    for _ in range(80):  # different texts around one long passage
        texts[len(texts)] = " ".join(rng.choices(WORDS, k=40)) + " " + passage + " " + " ".join(rng.choices(WORDS, k=20))
    texts |= {5000: None, 5001: "", 5002: " \t\n", 5003: "Kador", 5004: "kador", 5005: texts[3].upper(), 5006: "Été É"}
    long = rng.choices(WORDS, k=30_000)
    texts |= {6000: " ".join(long), 6001: " ".join(_edited(rng, long, 500))}
    df = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(df).collect()}
    assert got == _components(texts)
    assert ngram_join.link_documents(df.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in [4, 5, 6, 7, 8, 9, 11, 12, 13, 17, 18, 26, 57, 86, 200, 1000]:
        for _ in range(60):
            common = rng.integers(0, 2**64, size, dtype=np.uint64)
            for extra in {0, size // 8, size // 4}:  # up to the least similarity of 0.8
                both = [np.sort(np.concatenate((common, rng.integers(0, 2**64, k, dtype=np.uint64)))) for k in (extra, size // 4 - extra)]
                a, b = (ngram_join.signatures(x, 0.8) for x in both)
                assert len(np.intersect1d(a, b)), (size, extra)
