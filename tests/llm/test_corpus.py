"""Corpus operators against plain computations on small tables, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import contextlib
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedpulse.llm import decontaminate, language_id, licenses, main_text, mixing, repeats, run_index, set_join, sharding, token_counts, vector_search
from feedpulse.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, size string"
ODD = [None, "", "  \n ", "one", "one two three", "É ß 日本語 text", "word " * 3000, "same old text of six words", "same old text of six words"]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, rng.randint(30, 120)) for _ in range(12)]
    out = [*ODD, *base]
    for text in base[:8]:
        for edits in range(1, 6):  # near copies around the threshold
            parts = text.split()
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = words(rng, 1)
            out.append(" ".join(parts))
    passage = words(rng, 60)
    return [*out, *(f"{words(rng, 20)} {passage} {words(rng, k)}" for k in range(5, 25, 5))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"src{k % 3}", "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None)], SCHEMA).repartition(3)


@pytest.mark.parametrize("members", [2, 1000])
def test_components_equal_all_pairs(docs, texts, members, monkeypatch):
    monkeypatch.setattr(set_join, "MEMBERS", members)  # with 2, a leader's group is spread over several parts
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(set(group)) < len(group) - 5
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.link_documents(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    kept = set_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group))


def test_no_documents_have_no_near_copies(docs):
    assert set_join.link_documents(docs.where("false")).isEmpty()


def test_run_index_finds_the_longest_string_that_stands_twice():
    for seed in range(60):
        rng = random.Random(seed)
        base = [rng.choice(b"ab\0") for _ in range(40)]
        text = b"\xff".join(bytes(base[:rng.randint(5, 40)] + [rng.choice(b"abc") for _ in range(rng.randint(0, 12))]) for _ in range(6)) + b"\xff"
        until = run_index.repeated_until(np.frombuffer(text, dtype=np.uint8))
        for i in range(len(text)):
            n = 0
            while i + n < len(text) and text.find(text[i:i + n + 1]) < text.rfind(text[i:i + n + 1]):
                n += 1
            assert max(until[i], i) == i + n


@pytest.mark.parametrize("group", [4000, 1])
def test_repeats_equal_all_windows(docs, texts, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)  # 1: every anchor with different runs is compared by hashes
    length = 200
    every = [*(t or "" for t in texts), "no id at all"]
    seen = Counter(t.encode()[i:i + length] for t in every for i in range(len(t.encode()) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        assert hashlib.sha256(got[k].kept).digest() == hashlib.sha256(kept).digest()
        assert (got[k].n_bytes, got[k].n_removed) == (len(data), int(gone.sum()))


def working_files(spark):
    """Paths and sizes of the files that shuffles and checkpoints hold at present."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    sizes = {}
    for root in [*blocks.localDirsString(), checkpoint_root(spark).removeprefix("file://")]:
        for folder, _, names in os.walk(root):
            for path in (os.path.join(folder, name) for name in names):
                with contextlib.suppress(FileNotFoundError):  # Spark clears old files at any time
                    sizes[path] = os.path.getsize(path)
    return sizes


def test_repeats_are_removed_with_few_working_files(spark):
    rng = random.Random(3)
    passage = rng.randbytes(300).hex()
    texts = [rng.randbytes(1000).hex() + passage * (k % 10 == 0) + rng.randbytes(1000).hex() for k in range(600)]
    before = working_files(spark)
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    written = sum(size for path, size in working_files(spark).items() if path not in before)
    assert sum(r.n_removed >= len(passage) for r in got) == 60
    assert written < 2 * sum(map(len, texts))  # whole texts are shuffled only once


def test_shards_are_the_best_cut_of_whole_groups(spark, docs):
    rng = random.Random(2)
    sizes = {rng.getrandbits(64) - 2**63: int(rng.paretovariate(1.1) * 10) for _ in range(2000)}
    cuts = sharding.cut_points(spark.createDataFrame(list(sizes.items()), "hash long, size long"), 8)
    totals = Counter()
    for key, size in sizes.items():
        totals[sum(key >= c for c in cuts)] += size

    def shards(capacity):
        n, room = 1, capacity
        for _, size in sorted(sizes.items()):
            if size > room:
                n, room = n + 1, capacity
            room -= size
        return n

    assert len(totals) <= 8 and shards(max(totals.values())) <= 8
    assert max(totals.values()) == max(sizes.values()) or shards(max(totals.values()) - 1) > 8
    rows = sharding.assign_shards(docs, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_shards_beside_a_very_large_group_are_even(spark):
    rng = random.Random(6)
    sizes = {rng.getrandbits(64) - 2**63: rng.randint(50, 150) for _ in range(4000)}
    large = sorted(sizes)[1700]
    sizes[large] = sum(sizes.values()) // 2  # a third of all
    cuts = sharding.cut_points(spark.createDataFrame(list(sizes.items()), "hash long, size long"), 8)
    totals = Counter()
    for key, size in sizes.items():
        totals[sum(key >= c for c in cuts)] += size
    *others, most = sorted(totals.values())
    assert len(totals) == 8 and most == sizes[large]
    assert max(others) < 1.4 * min(others)


def test_budget_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 100.0)], "top string, low string, limit double")
    got = {(r.top, r.low): round(r.budget, 6) for r in mixing.share_budget(leaves, ["top", "low"], {}, 120.0).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 60}
    got = {(r.top, r.low): round(r.budget, 6) for r in mixing.share_budget(leaves, ["top", "low"], {}, 500.0).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}


def test_mixture_keeps_columns_and_repeats_scarce_documents(docs):
    mixture = mixing.Mixture(docs, {"source": "source"}, {"source": {"src1": 5.0}}, budget=1.0, max_epochs=2)
    taken = mixture.select(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in mixture.copies(docs).collect())
    assert mixing.Mixture(docs.limit(0), {"source": "source"}, {}).select(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["ΑΣ it's I'LL ''s", "<|endoftext|>x a<|startoftext|>", "İstanbul a\xa0b\x85c\x1cd", "½ ² ª 🙂🙂 123"]
    import pyarrow as pa

    assert list(token_counts.counter(path)(pa.array(odd))) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in odd]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert all(got[k] == len(tokenizer.encode(t or "", add_special_tokens=False)) for k, t in enumerate(texts))


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (300, 6)) / 4
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.5, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    got = defaultdict(list)
    for r in vector_search.top_k(table, table.where("vec_id % 50 = 0"), k=5).orderBy("rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    assert got == {q: sorted((-int(whole[q] @ whole[k]), k) for k in range(300) if k != q)[:5] for q in range(0, 300, 50)}


def test_repeated_queries_are_answered_once(spark):
    rows = [(k, [float(k), 1.0]) for k in range(8)] + [(3, [3.0, 1.0])] * 2 + [(7, [-7.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vector_search.top_k(table, table.where("vec_id in (3, 7)"), k=3, scale=1).collect()
    found = defaultdict(list)
    for r in asked:
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(found[3]) == [(1, 7, 22), (2, 6, 19), (3, 5, 16)]
    assert sorted(found[7]) == sorted([(1, 6, 43), (2, 5, 36), (3, 4, 29), (1, 0, 1), (2, 1, -6), (3, 2, -13)])
    assert vector_search.top_k(table.limit(0), table.limit(0)).collect() == []


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (16, 30, 60, 3)]
    texts = [f"{words(rng, 3000)} {items[0]} {words(rng, 10)}", f"{words(rng, 9)}\n{items[2]}", items[3], f"{items[3]} and more words here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 2), (2, 3), (3, 3)}
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [4, 5]


def test_leaks_equal_a_plain_containment_search(spark):
    rng = random.Random(12)
    items = [words(rng, n) for n in (1, 2, 3, 4, 5, 6, 7, 9, 20, 40, 300)] + ["?!", None, "", "Is it \"quoted\", or (not) at all?"]
    texts = [None, "", "?!", items[0], items[1].upper(), f"{items[1]} and more", "Well: «Is it quoted, or not at all»."]
    for item in items[2:11]:
        inside = item.split()
        for edits in range(4):  # some edits keep four fifths of the shingles, others don't
            for _ in range(edits):
                inside[rng.randrange(len(inside))] = words(rng, 1)
            texts.append(f"{words(rng, rng.randint(0, 200))} \"{' '.join(inside)}\" {words(rng, 3)}")
    plain = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]

    def shingles(w, n):
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())

    expected = {}
    for k, item in enumerate(items):
        w = re.findall(r"[^\W_]+", (item or "").lower())
        width = len(w) if len(w) in (3, 4) else 5
        for d, text in enumerate(plain):
            if w and (share := len(shingles(w, width) & shingles(text, width)) / len(shingles(w, width))) >= 0.8:
                expected[d, k] = share
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == pytest.approx(expected) and len(expected) > 12
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, nothing).collect() == [] and decontaminate.drop_leaks(docs, nothing).count() == len(texts)


def test_license_phrases_and_edited_notices(spark):
    texts = ["Released under the MIT License. Again, under the mit-license!", None, "", "cc by",
             "This work is licensed under the terms of the GNU General Public License, version 3.", "CC BY-NC 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan(docs).collect()}
    assert got == {0: (10, 2, 1, 6, "mit", "mit"), 1: (0, 0, None, None, "", ""), 2: (0, 0, None, None, "", ""),
                   3: (2, 0, None, None, "", ""), 4: (15, 0, None, None, "", "gpl-3"), 5: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc")}


def test_licenses_of_one_family_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {gnu.format("", 2): "gpl-2", gnu.format("", 3): "gpl-3", gnu.format("Lesser ", "2.1"): "lgpl", gnu.format("Affero ", 3): "agpl-3",
             "This work is licensed under the GNU General Public License, version 2.": "gpl-2",
             "This work is licensed under version 3 of the GNU General Public License.": "gpl-3",
             "This work is licensed under the GNU General Public License v3": "gpl-3",
             cc.format(""): "cc-by", cc.format("-ShareAlike"): "cc-by-sa", cc.format("-NonCommercial"): "cc-by-nc",
             cc.format("-NoDerivatives"): "cc-by-nd", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
             f"{gnu.format('', 2)} {'other words ' * 9} {gnu.format('', 3)}": "gpl-2,gpl-3"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_host_votes_decide_the_main_text(spark):
    page = '<body><div class="box1"><p>{}</p></div><div class="text{}"><h1>T&amp;T</h1><p>{}<br>more</div><div class="comments">no</div></body>'
    rows = [(k, "https://a.example/x", page.format("short", k, "long text " * 20)) for k in range(5)]
    rows += [(5, "https://a.example/y", page.format("a very long box " * 30, 5, "tiny")), (6, None, "<p>alone"), (7, "%%", None)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[5] == "T&T\n\ntiny more" and got[6] == "alone" and got[7] == ""


def test_furniture_words_and_open_elements_do_not_take_the_article():
    text = "<p>All of the article's text stands here.</p>"
    kept = "All of the article's text stands here."
    for page in ("<body class='has-sidebar'>{}</body>", "<div class='content no-sidebar'>{}</div>", "<div class='page sidebar-right'>{}</div>",
                 "<article class='post comments-open'>{}</article>", "<div class='sidebar-layout'><main>{}</main></div>",
                 "<datalist><option value=a></datalist>{}", "<svg viewBox='0 0 1 1'/>{}<svg><text>no</text></svg>", "<button>{}<button>no</button>",
                 "<iframe src='/a'/>{}"):
        assert main_text.main_text(page.format(text)) == kept, page
    comments = "<div id='comments' class='comment-list'><article class='comment'><p>" + "A reader writes a lot. " * 20 + "</article></div>"
    for page in ("<article>{}</article>", "<div class='post comments-open'>{}</div>"):
        assert main_text.main_text(f"<body>{page.format(text)}{comments}<div class='ad'>Buy this now, it is cheap.</div></body>") == kept


def test_furniture_is_left_out_on_any_element():
    text = "<h1>Title</h1><p>The first paragraph of the article.</p>{}<p class=header>And <span class=note>the</span> second.</p>"
    kept = "Title\n\nThe first paragraph of the article.\n\nAnd the second."
    for extra in ("<p class='advert'>Buy this now.</p>", "<p class=ad>Buy this <b>now</b>", "<ul class='share'><li>Send<li>Print</ul>",
                  "<ol class='commentlist comments'><li><p>A reader writes.</p></li></ol>", "<div class='cookiebar'>We use cookies.</div>",
                  "<table id=sponsored><tr><td>Cheap</td></tr></table>", "<blockquote class='newsletter-signup'>Subscribe</blockquote>"):
        assert main_text.main_text(f"<body><article>{text.format(extra)}</article></body>") == kept, extra
        assert main_text.main_text(f"<body><article>{text.format('')}</article>{extra}</body>") == kept, extra
        assert main_text.main_text(f"<body><div class=post>{text.format('')}{extra}</div></body>") == kept, extra
    inline = "<p>The text <span class='ad'>buy now</span>goes <a class='share' href='/s'>send</a>on.</p>"
    assert main_text.main_text(f"<article>{inline}</article>") == "The text goes on."
    whole = "<table class='related'><tr><td><h1>Title</h1><p>An article in a badly named table.</p></td></tr></table>"
    assert main_text.main_text(whole) == "Title\n\nAn article in a badly named table."


def test_an_article_in_unequal_sections_is_whole(spark):
    lead, body = "<p>The lead says what happened. " * 3, "<p>The body tells the rest at length. " * 9
    pages = ("<body><div>Tags</div><article><section class=lead>{}</section><section class=body>{}</section></article></body>",
             "<body><div>Tags</div><div class=post><div class=lead>{}</div><div class=body>{}</div></div></body>",
             "<body><article class=lead>{}</article><article class=body>{}</article></body>", "<div class=lead>{}</div><div class=body>{}</div>")
    rows = [(10 * k + n, f"https://{k}.example/{n}", page.format(lead, body)) for k, page in enumerate(pages) for n in range(3)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 12
    assert {r.text for r in got} == {"\n\n".join(["The lead says what happened."] * 3 + ["The body tells the rest at length."] * 9)}


def test_languages_are_told_apart_on_held_out_words():
    import pyarrow as pa

    counts = {"a": {"stone": 9, "stones": 4, "tone": 3}, "b": {"pierre": 9, "pierres": 4, "terre": 3}}
    model = language_id.learn_pieces(counts, ["st", "one", "ones", "pi", "erre", "t", "s", "o", "n", "e", "p", "i", "r"])
    found, score = language_id.classify(pa.array(["Stones tones!", "serre pierre", None, "", "12 !"]), model)
    assert found.to_pylist() == ["a", "b", "und", "und", "und"]
    assert score[0] > 0.9 and score[2] == 0
