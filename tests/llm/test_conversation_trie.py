"""The prefix trie equals one built by listing every prefix.  All conversations are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import pytest

from martkit.llm.conversation_trie import SpillingQueue, conversation_trie, number_turns, prefix_trie

DDL = "conv_id bigint, turn bigint, role string, text string, depth string"


def listed(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Rows of the trie, from a dictionary of all prefixes."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else -1
        rows.append((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def rows_of(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


HELLO, ANSWER = ("user", "Hello"), ("assistant", "Hi! Was möchten Sie?")
CONVERSATIONS = {
    **{c: [HELLO, ANSWER] for c in range(100_000, 100_040)},  # many copies, over several runs of ids
    3: [HELLO, ANSWER, ("user", "x" * 5000)],
    4: [HELLO, ("assistant", "Hello")],
    5: [("assistant", "Hello")],
    6: [HELLO, HELLO, HELLO, HELLO],
    7: [("", "")],
    8: [HELLO],
    70_000: [("", ""), ("user", "")],
}


def table(spark, conversations):
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, DDL)


@pytest.mark.parametrize("shard_conversations", [2, 5, 10_000])
def test_equals_listing_of_prefixes(spark, shard_conversations):
    trie = prefix_trie(number_turns(table(spark, CONVERSATIONS)), shard_conversations=shard_conversations)
    assert rows_of(trie) == listed(CONVERSATIONS)


def test_missing_values_ties_and_repeated_rows(spark):
    rows = [(1, 5, "user", "b", ""), (1, None, None, None, ""), (1, 5, "user", "a", ""), (2, 0, "", "", ""), (2, 0, "", "", ""), (None, 1, "user", "lost", "")]
    want = {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("", "")]}
    assert rows_of(conversation_trie(spark.createDataFrame(rows, DDL))) == listed(want)


def test_conversations_without_turns_end_at_the_root(spark):
    members = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    trie = prefix_trie(number_turns(table(spark, {2: [HELLO]})), members)
    assert rows_of(trie) == listed({1: [], 2: [HELLO], 3: []})


def test_empty_table_has_no_nodes(spark):
    assert conversation_trie(table(spark, {1: []}).limit(0)).collect() == []


def test_queue_gives_messages_in_order_across_files():
    queue = SpillingQueue(limit=3)
    messages = [(-(i % 5), i % 3, i % 2, i, 2 * i) for i in range(60)]
    for message in messages:
        queue.push(message)
    assert queue.files
    for receiver in sorted({m[:3] for m in messages}):
        assert sorted(queue.take(receiver)) == sorted(m[3:] for m in messages if m[:3] == receiver)
    assert not queue.recent and not queue.files
