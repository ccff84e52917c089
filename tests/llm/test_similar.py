import random

import numpy as np

from tests.llm.samples import documents, odd_documents
from wxlayers.llm.components import components
from wxlayers.llm.similar import Join, near_pairs, packed_sets, parities, set_id, similar_groups


def shingles(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected_groups(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (number, _) in enumerate(rows):
        known = [n for n in (smallest.get(root(i)), number) if n is not None]
        smallest[root(i)] = min(known, default=None)
    return sorted(((n, len(s), smallest[root(i)]) for i, ((n, _), s) in enumerate(zip(rows, sets))), key=str)


def near_copies(rng):
    """Groups of texts changed word by word, some sharing a common passage, of many lengths."""
    passage = " ".join(f"p{i}" for i in range(40))
    texts = []
    for group in range(25):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 7, 9, 10, 12, 16, 25, 60, 150]))]
        for _ in range(rng.randint(1, 12)):
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = [f"n{rng.randint(0, 99)}"] * rng.randint(0, 1)
                words = words or ["w"]
            texts.append(" ".join(words) + (" " + passage if group % 4 == 0 else ""))
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    for seed in (1, 2):
        docs = documents(spark, near_copies(random.Random(seed))).repartition(4)
        if seed == 2:
            docs = docs.unionAll(odd_documents(spark).where("doc_id is null or doc_id not in (4, 5)"))
        rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
        found = similar_groups(docs).collect()
        got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str)
        assert got == expected_groups(rows)


def test_repeated_ids_and_empty_tables(spark):
    found = similar_groups(odd_documents(spark)).collect()
    assert len(found) == 10
    assert {r["component_id"] for r in found if r["doc_id"] == 4} == {4}
    assert similar_groups(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 if n <= 60 else 100 if n < 200 else 200 for pair in links for n in pair}


def test_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    join = Join()
    base = [f"w{i}" for i in range(300)]
    for changed in (0, 1, 5, 40, 300):
        a, b = join.shingles(" ".join(base)), join.shingles(" ".join(["x"] * changed + base[changed:]))
        pairs = zip(parities(a), parities(b), strict=True)
        bits = sum(((x ^ y) & ((1 << 64) - 1)).bit_count() for x, y in pairs)
        assert bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_comparing_blocks_keeps_every_similar_pair():
    join, rng = Join(), random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"n{i}x{rng.randint(0, 99)}"
        texts.append(" ".join(words))
    sets = [join.shingles(t) for t in texts]
    size, node = np.array([len(s) for s in sets]), np.arange(60)
    sketch = np.array([parities(s) for s in sets], np.int64).view(np.uint64)
    block = [node, node, size, np.zeros(60, np.int64), np.ones(60, np.int64), sketch]
    found = set(zip(*(c.tolist() for c in near_pairs(block, block, True, 85)[:2])))
    similar = {
        (i, j)
        for j in range(60)
        for i in range(j)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))
    }
    assert similar and similar <= found and len(found) < 60 * 59 // 2


def test_a_group_larger_than_a_block_keeps_its_links(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"n{rng.randint(0, 9)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    found = similar_groups(documents(spark, texts)).collect()
    got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str)
    assert got == expected_groups(rows)


def test_only_texts_to_compare_are_shuffled(spark):
    docs = documents(spark, [f"a b c d e f {i}" for i in range(2000)]).unionAll(odd_documents(spark).where("doc_id is null"))
    join = Join()
    wanted = [(join_id(join, r["text"]), r["doc_id"]) for r in docs.where("doc_id is null or doc_id % 500 = 3").collect()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many to broadcast
    try:
        found = packed_sets(docs, spark.createDataFrame(wanted, "set_id binary, doc_id long"), join)
        ids = [bytes(r["set_id"]) for r in found.collect() if r["set_id"]]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {i for i, _ in wanted if i} <= set(ids) and len(ids) < 20
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def join_id(join, text):
    return set_id(join.shingles(text or ""))
