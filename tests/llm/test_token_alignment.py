"""Token alignment against a walk over every byte. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import token_alignment

ODD = [None, "", " ", "  two  spaces ", "plain words", "plain words", "É ß 日本語 𒀀𒀁 text", "a▁b", "tab\tline\n\n end", "<|endoftext|></s> <0x41>",
       "\x00 zero", "é combined", "don't 1234567 !!", "👩‍👩‍👧 family"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(one, other, text):
    """(ids of a, ids of b, groups, links) from decoded bytes alone."""
    a, b = one._tokenizer.encode(f" {text}", add_special_tokens=False).ids, other._model.encode(text)
    sizes = [[len(side.bytes[k]) for k in ids] for side, ids in ((one, a), (other, b))]
    if any(b"".join(side.bytes[k] for k in ids) != f" {text}".encode() for side, ids in ((one, a), (other, b))):
        return [], [], [], []
    owner = [[k for k, n in enumerate(s) for _ in range(n)] for s in sizes]
    links = sorted(set(zip(*owner, strict=True)))
    cuts = sorted(set(accumulate(sizes[0])) & set(accumulate(sizes[1])))
    groups = []
    for start, end in zip([0, *cuts], cuts, strict=False):
        groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(own[start:end]))) for ids, own in zip((a, b), owner, strict=True)))
    return a, b, groups, [(a[x], b[y]) for x, y in links]


def test_alignment_equals_a_walk_over_the_bytes(spark, files):
    rng = random.Random(2)
    signs = ["a", "the", " ", " ", "é", "日", "𒀀", "-", "7", "\n", "Über", "ing", "'s"]
    texts = [*ODD, *("".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(60))]
    table = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    one, other = token_alignment.ByteLevelTokens(files[0]), token_alignment.PieceTokens(files[1])
    walked = [walk(one, other, t) if t else ([], [], [], []) for t in texts]
    counts = Counter(link for *_, links in walked for link in links)
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = {k: (len(a), len(b), len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                for k, (a, b, groups, links) in enumerate(walked)}
    found = token_alignment.with_link_counts(token_alignment.align(table, *files)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert sum(r.n_a == 0 for r in found) == 3  # null, empty, and the sign that pieces write for a space


def test_long_texts_are_cut_where_no_token_is(files):
    rng = random.Random(8)
    text = " ".join(rng.choice(["word", "Wörter,", "x  y", "日本", "'s", "42", "end.\n"]) for _ in range(3000))
    one, other = token_alignment.ByteLevelTokens(files[0]), token_alignment.PieceTokens(files[1])
    parts = list(token_alignment.parts_of(text, 500))
    assert len(parts) > 20 and "".join(parts) == f" {text}"
    for side in (one, other):
        whole = side(f" {text}")
        cut = [side(part) for part in parts]
        assert [k for ids, _ in cut for k in ids.tolist()] == whole[0].tolist()
        at = list(accumulate((len(p.encode()) for p in parts), initial=0))
        assert [e + start for (_, ends), start in zip(cut, at, strict=False) for e in ends.tolist()] == whole[1].tolist()


def test_long_pair_tables_are_joined_by_shuffling(spark, files, monkeypatch):
    table = spark.createDataFrame([(1, "some words"), (2, "some more words"), (3, None)], "doc_id long, text string")
    sent = sorted(map(tuple, token_alignment.with_link_counts(token_alignment.align(table, *files)).collect()))
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", 0)
    assert sorted(map(tuple, token_alignment.with_link_counts(token_alignment.align(table, *files)).collect())) == sent
    assert token_alignment.with_link_counts(token_alignment.align(table.where(F.lit(False)), *files)).collect() == []


def test_words_met_before_are_not_encoded_again(files, monkeypatch):
    aligner, encoded = token_alignment.Aligner(*files), []
    encode = aligner.one
    monkeypatch.setattr(aligner, "one", lambda text: encoded.append(text) or encode(text))
    aligner.texts(pa.array(["some plain words"]))
    aligner.texts(pa.array(["plain old words", "some words"]))
    assert encoded == [" some plain words", " old"]


def test_forgotten_words_are_measured_again(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 4)
    aligner = token_alignment.Aligner(*files)
    for text in ("one two three", "two four five six", "six two one", "seven two", "  loose six", "Über two don't three"):
        counts, groups, pairs = aligner.texts(pa.array([text]))
        expected = aligner.whole(text)
        assert (counts.tolist(), groups, pairs.tolist()) == (expected[0].tolist(), expected[1], expected[2].tolist())
