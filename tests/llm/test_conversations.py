"""Prefix trees and training examples of conversations against plain computations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import chat_format, jobs, prefix_trie

SCHEMA = "conv_id long, at int, role string, text string, key string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    """{(smallest member, depth): the other columns}, from every prefix of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                               sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))))
            for p, m in members.items()}


@pytest.mark.parametrize("shard_turns", [1, 7, 500_000])
def test_trie_equals_all_prefixes(spark, shard_turns):
    rng, conversations = random.Random(3), {}
    for conv in range(-5, 140):
        opening = (("system", "one very common turn"),) if conv % 3 else ()
        conversations[conv] = opening + tuple((rng.choice(["user", ""]), rng.choice(["a b", " ", "", "x\ty z", "é"])) for _ in range(rng.randint(0, 5)))
    conversations |= {conv: conversations[7] for conv in range(1000, 3100, 7)}  # many equal conversations
    conversations[500] = tuple(("user", str(k % 3)) for k in range(300))
    conversations[501] = conversations[500][:299]
    rows = [(conv, k, role or None, text or None, "extra") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(conv, None, None, None, None) for conv in conversations] + [(None, 1, "user", "no id", None)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_turns)
    found = nodes.collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(conversations)
    assert len(found) == len(plain_trie(conversations))


def test_trie_of_no_conversation_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_gives_every_child_its_own_slot():
    rng = random.Random(1)
    for _ in range(20):
        tree, known, parents = prefix_trie.DoubleArray(4), {}, [0]
        for _ in range(4):
            pairs = sorted({(p, rng.randrange(60)) for p in parents for _ in range(rng.randint(0, 6))})
            if not pairs:
                break
            slots = tree.add(np.array([p for p, _ in pairs]), np.array([c for _, c in pairs]))
            known |= dict(zip(pairs, slots.tolist(), strict=True))
            parents = slots.tolist()
        assert len(set(known.values())) == len(known)
        assert all(tree.base[p] + c == slot and tree.check[slot] == p for (p, c), slot in known.items())


def test_every_text_is_read_back(spark):
    signs = ["<", "|", "\\", ">", "im_end", "im_start", "im_sep", "text", "\n", "a", "$1", "é", " "]
    rng = random.Random(4)
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None, "", "<|im_end|>", r"<\|im_end|>"]
    roles = ["user", "assistant", None, "<|im_sep|>", "system"]
    rows = [(k // 9, k % 9, rng.choice(roles), text) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("parts", chat_format.text_part(F.col("text")))
    examples = chat_format.format_turns(table)
    read = examples.select("conv_id", chat_format.read_turns(chat_format.formatted()).alias("turns"), chat_format.learned_text().alias("learned"))
    expected = defaultdict(list)
    for conv, _, role, text in rows:
        expected[conv].append((role or "", text or ""))
    got = {r.conv_id: r for r in read.collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == expected
    assert {k: r.learned for k, r in got.items()} == {k: "".join(t for role, t in turns if role == "assistant") for k, turns in expected.items()}
    digests = {r.conv_id: r for r in jobs.format_digests(examples).collect()}
    assert digests[0].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in expected[0])) and digests[0].n_turns == 9


def test_parts_leave_placeholders_references_and_token_counts(spark):
    parts = [("text", "Look: <|", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), None,
             ("text", "and hear", None, None, None, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("document", None, "c.pdf", None, None, None, None), ("note", "unknown kinds are text", None, None, None, None, None)]
    rows = [(1, 2, "user", parts), (1, None, "system", None), (1, 3, "assistant", [("image", None, "d.png", 28, 28, None, None)])]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<struct<{chat_format.PART}>>")
    found = chat_format.format_turns(table).withColumn("text", chat_format.formatted()).first()
    assert found.text == ("<|im_start|>system<|im_sep|><|im_end|>"
                          "<|im_start|>user<|im_sep|>Look: <\\|<|image|><|text|>and hear<|audio|><|document|><|text|>unknown kinds are text<|im_end|>"
                          "<|im_start|>assistant<|im_sep|><|image|><|im_end|>")
    assert [tuple(a) for a in found.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 0), ("image", "d.png", 1)]
    assert found.expanded_tokens == 42
    assert [s.text for s in found.segments if s.learned] == ["<|image|>"]


def test_no_turns_give_no_examples(spark):
    table = spark.createDataFrame([], f"conv_id long, turn int, role string, parts array<struct<{chat_format.PART}>>")
    assert jobs.format_digests(chat_format.format_turns(table)).collect() == []
