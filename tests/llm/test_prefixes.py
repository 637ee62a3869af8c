"""The tree of conversation openings against one built in memory. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from arrears.llm.prefixes import prefix_tree
from arrears.llm.spilling import SpillingQueue


def plain(conversations):
    members, children, leaves, saved, ends = defaultdict(list), Counter(), Counter(), Counter(), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children.update(p[:-1] for p in members if p)
    for p, ids in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(ids) - 1) * len(p[-1][1]) if p else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return Counter((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], digest(ends[p]))
                   for p, ids in members.items())


def test_tree_equals_one_built_in_memory(spark):
    rng = random.Random(5)
    said = {}
    for c in range(-20, 130):
        said[c] = [(rng.choice(["user", ""]), rng.choice(["hi", "héllo", ""])) for _ in range(rng.choice([1, 3, 3, 9]))]
    said[500] = [("user", str(i)) for i in range(300)]
    said[501] = said[500][:170] + [("user", "other")]
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, node int")
    silent = spark.createDataFrame([(900,), (5,), (None,)], "conv_id long")
    assert Counter(tuple(r) for r in prefix_tree(turns).collect()) == plain(said)
    # Few messages in memory and short bands make the queue spill and totals cross bands.
    assert Counter(tuple(r) for r in prefix_tree(turns, silent.union(turns.select("conv_id")), 3, 4).collect()) == plain(said | {900: []})


def test_empty_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 7, "user", "a")], "conv_id long, turn long, role string, text string")
    assert Counter(tuple(r) for r in prefix_tree(turns).collect()) == plain({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_tree(turns.limit(0)).collect() == []
    only = prefix_tree(turns.limit(0), turns.select("conv_id")).collect()
    assert Counter(tuple(r) for r in only) == plain({1: [], 2: []})


def test_spilling_queue_keeps_order():
    rng = random.Random(2)
    queue, inside = SpillingQueue(4), []
    for _ in range(600):
        if inside and rng.random() < 0.45:
            assert queue.peek() == min(inside)
            inside.remove(queue.pop())
        else:
            inside.append((rng.randrange(50), "x", rng.randrange(9)))
            queue.push(inside[-1])
    assert [queue.pop() for _ in inside] == sorted(inside) and queue.peek() is None
