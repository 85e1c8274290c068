"""Mixing, sharding, chat formatting and vector links against brute force and round trips."""

import hashlib
import random

import numpy as np

from tideway.llm import chat_format, embedding_dedup, mixing, sharding
from tideway.llm.components import connected_components


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(n, "abc"[min(2, rng.randrange(6))] if n % 50 else None, "w " * rng.randrange(0, 200)) for n in range(6000)]
    df = spark.createDataFrame(rows + [(7000, "d", None), (7001, "d", "")], "doc_id long, source string, text string")
    got = mixing.mix_sources(df, [3, 1, 2]).toPandas()
    assert len(got) == 6002 and got["doc_id"].is_unique
    assert (got["copies"] * got["size"] <= 2 * got["size"]).all()
    got["taken"] = got["copies"] * got["size"]
    by = got.groupby("stratum").agg(taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"))
    assert (abs(by["taken"] - by["target"]) <= 200).all()
    assert abs(by["target"].sum() - 1.5 * by["own"].sum()) < 1e-3 and (by["target"] <= 2 * by["own"] + 1e-6).all()
    again = mixing.mix_sources(df.repartition(7), [3, 1, 2]).toPandas().sort_values("doc_id")["copies"].tolist()
    assert again == got.sort_values("doc_id")["copies"].tolist()
    plan = mixing.mix_sources(df, [3, 1, 2])
    assert mixing.take_mix(df, plan).count() == got["copies"].sum()
    assert mixing.mix_sources(df.limit(0), [1]).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    df = spark.createDataFrame([("0a", 10, 1), ("0b", 100, 1), ("0c", 100, 1), ("1", 0, 1)], "stratum string, source_size long, units long")
    got = {r.stratum: r.target for r in mixing.source_targets(df, [3, 1, 2], 1.5, 2.0).collect()}
    assert got["0a"] == 20 and got["1"] == 0 and abs(got["0b"] - 295 / 3) < 1e-9 and abs(got["0c"] - 590 / 3) < 1e-9


def test_rounding_keeps_both_sums():
    rng = random.Random(4)
    chance, size = [rng.random() for _ in range(3000)], [float(rng.randrange(1, 500)) for _ in range(3000)]
    got = mixing.round_balanced(chance, size, "s", last=False)
    assert sum(0 < c < 1 for c in got) <= 2
    assert abs(sum(got) - sum(chance)) < 1e-5 and abs(np.dot(got, size) - np.dot(chance, size)) < 1e-3


def test_lookup_table_is_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    full, less = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    assert sum(a != b for a, b in zip(full, less) if a != 9) < 0.2 * 1009


def test_shards_follow_from_keys_alone(spark):
    df = spark.createDataFrame([(n % 300, "t", "mine") for n in range(600)] + [(None, None, None)], "doc_id long, _slotless string, shard string")
    got = sharding.place_on_shards(df, ["doc_id"], 8).collect()
    assert len(got) == 601 and len({(r.doc_id, r.shard) for r in got}) == 301 and {r.shard for r in got} == set(range(8))
    alone = sharding.place_on_shards(df.filter("doc_id = 5"), ["doc_id"], 8).first()
    assert alone.shard == next(r.shard for r in got if r.doc_id == 5)


def test_chat_reads_back_exactly(spark):
    # Made-up turns that spell out control marks.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a <\\| b <|im_end|>"), (1, 1, "assistant", None),
            (2, 0, "sys\\n\n<|x", "é𝄞 \n\n<|"), (2, 5, None, ""), (3, 0, "assistant", "x" * 70_000 + " <|" * 30_000), (None, 0, "user", "hi")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(df)).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda x: x[:2] + (len(x[2]),))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        orders = [turns, turns[:1] + turns[:0:-1]]  # equal turns have no order of their own
        digests = {hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in o).encode()).hexdigest() for o in orders}
        assert got[conv].n_turns == len(turns) and got[conv].turns_sha256 in digests
        assert got[conv].loss_chars == len(learned) and got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.read_back(chat_format.format_turns(df.limit(0))).count() == 0


def test_loss_mask_covers_texts_and_their_ends():
    ranks = chat_format.default_ranks()
    tokenizer, start, end = chat_format.load_tokenizer(ranks)
    ids, mask = chat_format.encode_turn("assistant", "fine <|im_end|>", True, ranks)
    assert list(ids).count(end) == 1 and ids[mask == 1][-1] == end and ids[0] == start
    assert not chat_format.encode_turn("user", "fine", False, ranks)[1].any()


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [(int(k), (centres[k % 12] + rng.normal(size=16) * rng.choice([0.02, 0.15, 1.0])).tolist(), int(k % 12 % 3)) for k in range(300)]
    vectors += [(1000 + k, vectors[3][1], vectors[3][2]) for k in range(40)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, vectors[0][1], None),
           (2004, [float("inf")] + [0.0] * 15, 1), (2005, [1.0, None], 1), (2006, [1.0], 1), (2007, [], 1)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(df, tile=50).collect()}
    x, label = np.array([v for _, v, _ in vectors]), np.array([c for *_, c in vectors])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    root = np.arange(len(x))
    for _ in x:
        root = np.where(linked, root[None], len(x)).min(axis=1)
    ids = np.array([i for i, *_ in vectors])
    for k, i in enumerate(ids):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[k].sum() - 1, ids[root[k]], ids[root[k]] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert embedding_dedup.link_embeddings(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (60, 59)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(61)}, **{k: 500 for k in range(500, 560)}}
