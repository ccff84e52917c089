import hashlib
import random
from collections import defaultdict

from tests.llm.samples import documents, odd_documents
from wxlayers.llm.dedup import exact_duplicates
from wxlayers.llm.sharding import shard_rows

WHITE_SPACE = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


def expected_duplicates(rows):
    groups = defaultdict(list)
    for number, text in rows:
        groups[(text or "").translate(WHITE_SPACE)].append((-len(text or ""), number is None, number or 0, number))
    found = []
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(m[3], min(members)[3], len(members), digest) for m in members]
    return sorted(found, key=str)


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    block = "".join(rng.choice("abcdé ") for _ in range(5000))
    parts = [block, block[::-1], "x", " ", "\n", "y" * 4096, "é" * 3000]
    docs = documents(spark, ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(150)])
    for table in (docs, odd_documents(spark)):
        found = exact_duplicates(table).collect()
        rows = [(r["doc_id"], r["text"]) for r in table.collect()]
        got = [(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found]
        assert sorted(got, key=str) == expected_duplicates(rows)
        assert sum(r["kept"] for r in found) == len({r["text_sha256"] for r in found})


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    docs = documents(spark, [f"text {i}" for i in range(2000)]).unionAll(odd_documents(spark))
    rows = shard_rows(docs.repartition(5)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * min(map(len, slots.values()))
    assert 120 < sum(r["grown_shard"] == 8 for r in rows) < 330
    assert len(rows) == 2010 and {r["size"] for r in rows if r["doc_id"] == 1} >= {1}


def test_shards_of_an_empty_table(spark):
    assert shard_rows(documents(spark, [])).count() == 0
