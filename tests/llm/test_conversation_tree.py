"""The prefix tree of conversations against a plain one, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cargolake.llm.conversation_tree import digest_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += own
            leaves[node[:depth]] += node not in children
    return sorted(
        (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(members[node]),
            len(children.get(node, ())),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest(),
        )
        for node in members
    )


def tree(spark, rows, ids):
    got = prefix_tree(digest_turns(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got.collect())


def test_random_conversations(spark):
    rng, conversations = random.Random(4), {}
    for conv in range(0, 60_000, 300):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "ça va"])) for _ in range(rng.randint(0, 6))]
        conversations[conv] = turns if rng.random() < 0.6 else list(rng.choice([*conversations.values(), turns]))
    rows = []
    for conv, turns in conversations.items():
        numbers = [None, *sorted(rng.sample(range(-50, 9000), len(turns)))][-len(turns) - rng.randint(0, 1) :][: len(turns)] if turns else []
        rows += [(conv, n, role, text or None) for n, (role, text) in zip(numbers, turns)]
    rng.shuffle(rows)
    assert tree(spark, rows, conversations) == plain_tree(conversations)


def test_long_conversations_are_pieced_together(spark):
    start = [("user", f"turn {i}") for i in range(2500)]
    conversations = {1: start, 2: start[:1500] + [("user", "else")] * 1100, 3: start[:2047], 4: start[:1], 5: start}
    rows = [(conv, 7 * n, *turn) for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    got = tree(spark, rows, conversations)
    assert len(got) == 1 + 2500 + 1100
    by_place = {(r[0], r[1]): r for r in got}
    size = lambda turns: sum(len(text) for _, text in turns)
    shared = size(start[:1]) * 4 + size(start[1:1500]) * 3 + size(start[1500:2047]) * 2 + size(start[2047:])
    assert by_place[1, 0][3:7] == (5, 1, 2, shared)
    assert by_place[1, 1500][4:6] == (2, 2) and by_place[2, 1501][2] == 1
    assert by_place[1, 2500][7] == hashlib.sha256(b"1,5").hexdigest()


def test_turns_without_conversation_and_empty_tables(spark):
    assert tree(spark, [(None, 1, "user", "lost"), (3, 1, None, None)], [3, 9]) == plain_tree({3: [("", "")], 9: []})
    assert tree(spark, [], [8, 6]) == plain_tree({6: [], 8: []})
    assert tree(spark, [], []) == []


def test_equal_turn_numbers_have_one_order(spark):
    rows = [(c, n, "user", t) for c in (1, 2) for n, t in [(0, "a"), (0, "b"), (0, "b"), (1, "c")]]
    assert len(tree(spark, rows, [1, 2])) == len(tree(spark, rows[::-1], [1, 2])) == 5
