"""The tree of shared beginnings against plain dictionaries of all prefixes."""

import random
from hashlib import sha256

from dinecard.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def plain_trie(conversations):
    """All nodes of ``conversations`` (id to list of (role, text)), each from every conversation anew."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, convs in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(p[:-1] == path for p in members if p), sum(p not in parents for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p), sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up_chats(seed, n, longest):
    """Made-up chats of few different turns, so that many begin alike."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "héllo"), ("", ""), ("assistant", "yes"), ("assistant", "")]
    return {5 * c: [turns[min(int(rng.expovariate(1.3)), 4)] for _ in range(rng.randint(1, longest))] for c in range(n)}


def trie_of(spark, chats, **more):
    rows = [(c, 10 * i, role or None, text or None, 0, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), **more)


def check(spark, chats, **more):
    got = [tuple(r) for r in trie_of(spark, chats, **more).collect()]
    want = plain_trie(chats)
    assert len(got) == len(want) and set(got) == want


def test_short_conversations_and_some_without_turns(spark):
    chats = made_up_chats(1, 150, 6)
    check(spark, chats)
    silent = {c: [] for c in (3, 1000)}
    check(spark, chats | silent, conversations=spark.createDataFrame([(c,) for c in [*chats, *silent]], "conv_id long"))


def test_totals_move_over_several_bands(spark):
    chats = made_up_chats(2, 12, 30)
    chats[1] = chats[0] * 2 + [("user", "end")] * 20
    chats[2] = chats[1][:45] + [("user", "other")]
    check(spark, chats)


def test_turns_without_number_or_conversation(spark):
    # Made-up turns: one without a number comes first, one without a conversation is left out.
    rows = [(7, 1, "user", "b", 0, ""), (7, None, "user", "a", 0, ""), (None, 1, "user", "lost", 0, ""), (7, 1, "user", "b", 0, "")]
    got = {tuple(r) for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({7: [("user", "a"), ("user", "b"), ("user", "b")]})
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
