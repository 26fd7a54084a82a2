import hashlib
from collections import Counter

import numpy as np
import pytest

from opsight.llm import key_exchange
from opsight.llm.jaccard_join import similar_documents
from opsight.llm.components import components
from opsight.llm.source_mix import apportion, mix_sources, word_count
from opsight.llm.substring_dedup import remove_repeated_passages

LAST = 2 ** 63 - 1


def words(text, lower=False):
    body = (text or "").encode()
    return (body.lower() if lower else body).split()


def test_passages_match_direct_search(texts):
    rows, first = texts.collect(), {}
    order = lambda i: LAST if i is None else i
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 12):
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, LAST), order(r.doc_id))
    want = []
    for r in rows:
        w = words(r.text)
        gone = [False] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < order(r.doc_id):
                gone[i:i + 13] = [True] * 13
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        want.append((r.doc_id, len(w), sum(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    got = [tuple(r)[:5] for r in remove_repeated_passages(texts).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert remove_repeated_passages(texts.limit(0)).count() == 0


def test_groups_match_direct_comparison(texts):
    rows = texts.collect()
    sets = []
    for r in rows:
        w = words(r.text, lower=True)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    least = {}
    for r, k in zip(rows, label):
        if r.doc_id is not None:
            least[k] = min(least.get(k, LAST), r.doc_id)
    want = [(r.doc_id, len(s), least.get(k)) for r, s, k in zip(rows, sets, label)]
    got = [tuple(r) for r in similar_documents(texts).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert similar_documents(texts.limit(0)).count() == 0


def test_short_fingerprints_keep_their_bucket_and_order():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype=np.uint64)
    short = key_exchange.shortened(keys, 300)
    assert (short % 300 == keys % 300).all() and (short // 300 == keys // 300 % (1 << 32)).all()


def test_large_cluster_is_joined_across_blocks(spark, monkeypatch):
    from opsight.llm import jaccard_join
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 8)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(40)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 40


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(None, 3), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long"), "u", "v").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


@pytest.mark.parametrize("weights,seats", [([5, 3, 1], 7), ([1, 1, 1, 1], 2), ([1000, 1, 1, 1, 1], 10), ([0, 4], 3)])
def test_seats_go_to_the_highest_quotients(spark, weights, seats):
    want = [0] * len(weights)
    for _ in range(seats):
        want[max(range(len(weights)), key=lambda i: (weights[i] / (2 * want[i] + 1), -i))] += 1
    df = spark.createDataFrame([(0, i, float(w), seats) for i, w in enumerate(weights)], "g int, i int, w double, seats int")
    assert [r.k for r in apportion(df, ["g"], "i", "w", "seats", "k").orderBy("i").collect()] == want


def test_mix_respects_targets_and_repeats(spark):
    rows = [(i, "word " * (i % 50), None if i % 7 == 0 else f"s{i % 4}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", word_count("text"))
    got = mix_sources(docs).collect()
    assert len(got) == 900 and all(r.taken <= 2 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - t) <= 64 for s, t in target.items())
    assert np.isclose(sum(target.values()), 1.5 * sum(r.size for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
