import random
from collections import Counter, defaultdict
from hashlib import sha256

from wxlayers.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def expected_nodes(rows, numbers=()):
    turns = defaultdict(list, {n: [] for n in numbers})
    for number, turn, role, text in rows:
        if number is not None:
            turns[number].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    whole = {n: tuple((t[3], t[5]) for t in sorted(found)) for n, found in turns.items()}
    members = defaultdict(list)
    for number, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(number)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    nodes = []
    for node, found in members.items():
        ends = ",".join(str(n) for n in sorted(found) if len(whole[n]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        figures = (len(found), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest())
        nodes.append((min(found), len(node), parent, *figures))
    return sorted(nodes)


def trie(spark, rows, numbers=None, **options):
    """The trie of made-up turns; the table has extra columns with names that the operator uses itself."""
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    others = None if numbers is None else spark.createDataFrame([(n,) for n in numbers], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, others, **options).collect()))


def test_nodes_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for number in range(400):
        length = rng.choice([1, 2, 3, 3, 4, 5, 7, 12])
        rows += [(number, t, rng.choice(["user", "assistant"]) if t > 1 else "user", rng.choice("aé")) for t in range(length)]
    rows += [(9000 + n, t, "user", "a") for n in range(0, 9000, 3) for t in range(2)]  # many copies
    rows += [(500, None, None, None), (500, 0, "", ""), (501, 2, "user", ""), (501, 2, "user", "b"), (501, 2, "user", "b")]
    rows += [(None, 0, "user", "a"), (502, 0, "user", None), (503, 0, None, "user")]
    numbers = [*range(395, 410), None, 410, 410]
    expected = expected_nodes(rows, [n for n in numbers if n is not None])
    assert trie(spark, rows, numbers) == expected
    assert trie(spark, rows, numbers, width=2) == expected
    assert trie(spark, rows, width=5) == expected_nodes(rows)


def test_tables_without_turns(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [7, 5]) == [(5, 0, None, 2, 0, 1, 0, sha256(b"5,7").hexdigest())]
