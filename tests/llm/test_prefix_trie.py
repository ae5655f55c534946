"""The trie of conversation prefixes against one built from plain lists.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from perigee.llm.prefix_trie import ordered_turns, prefix_trie


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, convs in sorted(members.items(), key=lambda x: -len(x[0])):
        children = [c for c in members if len(c) == len(node) + 1 and c[:-1] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out[node] = (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(out[c][5] for c in children) or 1,
            sum(out[c][6] for c in children) + (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("unit_turns", [3, 40, 100000])
def test_equals_plain_trie(spark, unit_turns):
    pick = random.Random(6)
    say = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "héllo"), ("user", "中")]
    talks = {i: [pick.choice(say) for _ in range(pick.randint(0, 7))] for i in range(120)}
    talks |= {200 + i: talks[5] + [("user", "more")] * (i % 3) for i in range(60)}
    talks |= {-4: [("user", str(i // 2)) for i in range(1500)], 9000: [("user", str(i // 2)) for i in range(1100)] + [("user", "hi")]} if unit_turns > 3 else {}
    if unit_turns == 40:
        talks = {i: turns[:60] for i, turns in talks.items()}
    elif unit_turns == 100000:
        talks = {i: turns for i, turns in talks.items() if len(turns) < 10} | {9001: [("user", "x")] * 1030}
    rows = [(c, at, role or None, text or None) for c, turns in talks.items() for at, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"), unit_turns)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(talks)


def test_order_of_turns(spark):
    rows = [(1, None, "b", "x"), (1, 5000, "a", "y"), (1, 2, None, None), (1, 2, "a", "z"), (1, 2, "a", "z"), (1, -3, "c", "w")]
    found = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in found] == [(1, "b", "x"), (2, "c", "w"), (3, "", ""), (4, "a", "z"), (5, "a", "z"), (6, "a", "y")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, place long, role string, text string")
    assert prefix_trie(turns, turns).count() == 0
