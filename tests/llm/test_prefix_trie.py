"""The conversation trie against one built from the rebuilt texts themselves."""

import re
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from flightlens.llm.prefix_trie import prefix_trie, prefixes, rebuilt_prefixes

SCHEMA = "conv_id long, turn int, role string, text string, print string"


def made_up_turns():
    """Conversations invented for the test: common openings, copies, gaps, NULLs, repeated and unordered rows."""
    rng = random.Random(5)
    rows = []
    for conv in [*range(0, 47), 60, 61, 63, 85, 99, *range(200, 230)]:
        says = rng.choice([["hi", "hello there"], ["hi", "hello there", "a b c"], ["hi"], [None, ""]])
        says = says + rng.choices(["x y", "long words  here\n", "é ü", "x y"], k=rng.randrange(5))
        numbers = [None, *range(7, 7 + 3 * len(says), 3)]
        rows += [(conv, numbers[i], None if text == "" else "user" if i % 2 else "assistant", text, "-") for i, text in enumerate(says)]
    rows += [row for row in rows if row[0] % 9 == 0]
    rows.append((None, 1, "user", "nobody", "-"))
    rng.shuffle(rows)
    return rows


def head_of(conv):
    return crc32(str(conv).encode()) % 4


def expected_nodes(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: own.get(c - c % 20, [])[: head_of(c)] + own[c][head_of(c) :] for c in own}
    members = defaultdict(list)
    for conv in sorted(built):
        for depth in range(len(built[conv]) + 1):
            members[tuple(built[conv][:depth])].append(conv)
    n_words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}
    out = set()
    for node, convs in members.items():
        subtree = [m for m in members if m[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(built[c]) == len(node))
        out.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
            sum(not children[m] for m in subtree), sum((len(members[m]) - 1) * n_words(m) for m in subtree),
            sha256(ends.encode()).hexdigest(),
        ))
    return out


def test_trie_matches_one_built_from_texts(spark):
    rows = made_up_turns()
    own = prefixes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    head = F.crc32(F.col("conv_id").cast("string")) % 4
    nodes = prefix_trie(rebuilt_prefixes(own, F.col("conv_id") - F.col("conv_id") % 20, head)).collect()
    assert len(nodes) == len({tuple(n) for n in nodes})
    assert {tuple(n) for n in nodes} == expected_nodes(rows)


def test_no_conversations_give_no_nodes(spark):
    own = prefixes(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(rebuilt_prefixes(own, F.col("conv_id"), F.lit(0))).count() == 0
