"""The corpus operations on small tables against brute-force versions, with odd rows."""

import hashlib
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrollflow.llm import chat, licenses, line_dedup, packing, tokens
from enrollflow.llm.common import components
from enrollflow.llm.decontaminate import find_items
from enrollflow.llm.line_dedup import dedup_lines
from enrollflow.llm.ngram_join import link_texts
from enrollflow.llm.quality import score_documents
from enrollflow.llm.token_counts import count_tokens
from enrollflow.llm.url_filter import Rule, judge_urls
from enrollflow.llm.vector_dedup import cell_plan, link_vectors
from enrollflow.llm.words import shingle_sets
from enrollflow.session import fresh_dir

DOCS = "doc_id long, text string, n_lines string, label string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    # Made-up words for the test.
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilmnorst", k=draw.randint(2, 8))) for _ in range(n))


def corpus():
    """Made-up texts: copies, near copies, a shared passage, empty, null and very long ones, repeated rows."""
    base, passage = prose(1, 120), prose(2, 40)
    rows = [(10, base), (11, base), (12, base.upper()), (13, base.replace(" ", "  ", 3) + " end")]
    rows += [(20 + i, f"{base} {prose(100 + i, 3)}") for i in range(6)]
    rows += [(30 + i, f"{prose(200 + i, 90)}\n{passage}\n{prose(300 + i, 5)}") for i in range(6)]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one two"), (44, "One  two"), (45, prose(5, 30_000)), (46, prose(6, 9))]
    rows += [(10, base), (None, passage), (50, "é" * 40 + "\n" + passage), (51, "<|endoftext|> a\n\n<|endoftext|>")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in corpus()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lowest(n, links):
    lead = list(range(n))
    for _ in range(n):
        for a, b in links:
            lead[a] = lead[b] = min(lead[a], lead[b])
    return lead


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101 + i) for i in range(30)] + [(7, 7), (500, 499)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long"), "test").collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 131)} | {499: 499, 500: 499}


@given(st.text(alphabet=st.sampled_from("<>s/[]INST\\ \n|aé"), max_size=60))
@settings(max_examples=300, deadline=None)
def test_escaped_texts_hold_no_control_string_and_come_back(text):
    escaped = chat.escape(text)
    assert not any(c in escaped for c in ("<s>", "</s>", "[INST]", "[/INST]"))
    assert chat.unescape(escaped) == text


def test_windows_hold_each_turn_once_as_new_and_mask_repeats(spark):
    # Made-up chat turns for the test.
    turns = [(1, 0, "system", "Be brief. </s>")]
    turns += [(1, i, "user" if i % 2 else "assistant", prose(i, 12 * i)) for i in range(1, 12)]
    turns += [(2, 0, None, None), (2, 1, "assistant", "[INST] yes"), (None, 0, "user", "hi"), (3, 0, "user", prose(9, 900))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.format_conversations(frame, tokenizer("byte_bpe_50k.json"), budget=500, history=120).collect()
    ids = tokens.WordIds(tokenizer("byte_bpe_50k.json"))
    for conv in (1, 2, 3, None):
        own = sorted((w for w in windows if w["conv_id"] == conv), key=lambda w: w["window"])
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        read = [chat.read_turns(w["text"]) for w in own]
        assert [t for w, r in zip(own, read) for t in r[w["n_repeated"] :]] == want
        loss = [chat.unescape(w["text"][s["start"] : s["end"]]) for w in own for s in w["loss_spans"]]
        assert loss == [t for r, t in want if r == "assistant"]
        for window, turns_read in zip(own, read):
            assert window["n_tokens"] <= 500 or window["n_turns"] == 1
            parts = window["text"].split("</s>")[:-1]
            assert window["n_tokens"] == sum(len(ids.ids(p + "</s>")) // 4 for p in parts)
            if conv == 1:
                assert turns_read[0] == want[0]
    assert len([w for w in windows if w["conv_id"] == 1]) > 2


def test_token_counts_match_the_library_and_fill_the_cache(spark, docs, empty):
    path, cache = tokenizer("word_bpe_49k.json"), fresh_dir(spark, "cache")
    library = tokens.load(path)
    want = sorted((str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in corpus())
    for _ in range(2):
        got = count_tokens(docs, path, cache).collect()
        assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == want
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() > 10
    assert count_tokens(empty, path, cache).count() == 0


@given(st.text(alphabet=st.sampled_from("ab1 \n\t,.'s\x1c\x85\xa0é漢🙂|<"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_word_ids_match_the_library(text):
    encoder = tokens.word_ids(tokenizer("byte_bpe_50k.json"))
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want


def test_packing_keeps_all_tokens_without_gaps(spark, docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(docs, path, end_id=2, capacity=256).collect()
    library = tokens.load(path)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t in corpus())
    texts, sequences = {}, {}
    for r in rows:
        assert len(r["token_ids"]) == 4 * r["length"] and (r["length"] == 256 or r["piece"] == 0)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] != 10:  # that row is there twice
            texts.setdefault(r["doc_id"], []).append((r["start"], bytes(r["token_ids"])))
    for places in sequences.values():
        ends = [at + n for at, n in sorted(places)]
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    got = [np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist() for parts in texts.values()]
    assert all(t in want for t in got) and sum(r["length"] for r in rows) == sum(map(len, want))
    assert len(sequences) <= 1.1 * sum(map(len, want)) / 256 + 1
    assert packing.pack(empty, path, end_id=2).count() == 0


def shingles(text, width=5):
    words = (text or "").translate(SMALL).encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_text_links_match_all_pairs(docs, empty):
    rows = corpus()
    sets = [shingles(t) for _, t in rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    lead = lowest(len(rows), links)
    named = {k: min((i for (i, _), own in zip(rows, lead) if own == k and i is not None), default=None) for k in lead}
    want = sorted((str(i), len(s), str(named[k])) for (i, _), s, k in zip(rows, sets, lead))
    got = link_texts(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == want
    assert len({k for k in lead}) < len(rows) - 8
    assert link_texts(empty).count() == 0


def test_texts_of_one_prefix_link_without_its_first(spark):
    rows, pairs = [], set()
    for k in range(0, 60, 3):
        words = sorted((f"w{k}x{i}" for i in range(400)), key=lambda w: next(shingle_sets([w.encode()], 1))[0])
        start, one, other = words[:30], words[100:170], words[200:270]
        rows += [(k, " ".join(start + one)), (k + 1, " ".join(start + other)), (k + 2, " ".join(start + other[:-1] + words[-1:]))]
        pairs.add((k + 2, k + 1))
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string"), width=1)
    assert {tuple(r) for r in found.where("doc_id <> component_id").select("doc_id", "component_id").collect()} == pairs


def test_near_copies_with_different_changes_match_all_pairs(spark):
    base, rows = prose(50, 150).split(), []
    draw = random.Random(51)
    for k in range(150):
        words = list(base)
        for place in draw.sample(range(150), k % 8):
            words[place] = f"new{draw.randrange(40)}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for _, t in rows]
    near = [(a, b) for a in range(150) for b in range(a + 1, 150) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(lowest(150, near)))


def test_texts_of_one_template_match_all_pairs(spark):
    # Made-up texts: a template of 100 words with 2 to 30 words of their own, so that some pairs just link.
    template = prose(60, 100)
    rows = [(k, f"{template} {prose(1000 + k, 2 + k % 29)}") for k in range(145)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    near = [(a, b) for a, b in combinations(range(145), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r["component_id"] for r in link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(lowest(145, near)))
    assert 10 < len(set(found.values())) < 100


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    x = np.repeat(centres, 12, axis=0) + rng.normal(scale=0.12, size=(360, 24))
    rows = [(i + 5, [float(v) for v in np.float32(row)], "x") for i, row in enumerate(x)]
    rows += [(1000, rows[0][1], None), (1001, [2 * v for v in rows[0][1]], None), (3, rows[12][1], None)]
    odd = [(2000, None, None), (2001, [0.0] * 24, None), (2002, [math.nan] + [1.0] * 23, None), (2003, [None] + [1.0] * 23, None), (2004, [1.0, 2.0], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label string").repartition(3)
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    place = {i: k for k, i in enumerate(order)}
    lead = lowest(len(rows), [(place[a], place[b]) for a, b in zip(*np.nonzero(np.triu(near)))])
    want = {rows[i][0]: (int(near[i].sum()), rows[order[lead[place[i]]]][0]) for i in range(len(rows))}
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(frame).collect()}
    assert {i: got.pop(i) for i, *_ in odd} == {i: (0, i) for i, *_ in odd}
    assert sum(got[i][0] for i in got) >= 0.99 * near.sum() > 1000
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)
    assert link_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.55, 0.76])
def test_vectors_that_lean_one_way_link_without_all_pairs(spark, shared):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = math.sqrt(shared) * unit(rng.normal(size=48)) + math.sqrt(1 - shared) * unit(rng.normal(size=(3000, 48)))
    x = unit(np.concatenate([x, unit(x[:1500]) + 0.3 * unit(rng.normal(size=(1500, 48)))])).astype(np.float32)
    exact = unit(x.astype(float))
    near = int((exact @ exact.T >= 0.95).sum()) - len(x)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = link_vectors(frame).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * near <= found <= near > 1500
    # Among more vectors of the kind, the share of pairs that are compared falls.
    compared = [cell_plan(exact[:2000], n, 0.95).compared / (n * n / 2) for n in (10**5, 10**7)]
    assert compared[0] < 0.2 and compared[1] < compared[0] / 4


def test_rules_decide_before_path_templates(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("block", "b.com", "/bad/")]
    urls = ["http://A.org/x/1", "http://s.a.org/y?q=/x/", "https://notorg/x", "http://a.org", None, "mail", "s://b.com/bad/7#a"]
    urls += [f"http://b.com/bad/{i}" for i in range(40)] + [f"http://b.com/good/{i}" for i in range(5)] + ["http://b.com/bad"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in judge_urls(frame, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(7)] == [
        ("a.org", "/x/1", "a.org/x/", "block"), ("s.a.org", "/y", "org/", "allow"), ("notorg", "/x", None, "allow"),
        ("a.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.com", "/bad/7", "b.com/bad/", "block"),
    ]
    assert judge_urls(frame.limit(0), rules).count() == 0


def test_lines_stay_only_where_they_stand_first(docs, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(SMALL)
    ident = lambda i: 2**63 if i is None else i
    owners = {}
    for i, text in corpus():
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), set()).add(ident(i))
    want = []
    for i, text in corpus():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == ident(i)]
        want.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "label", "n_lines", "n_dropped"]
    assert sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()) == sorted(want)
    assert dedup_lines(empty).count() == 0


def test_items_are_found_inside_long_documents(spark, docs, empty):
    items = [(1, prose(2, 40).upper()), (2, prose(77, 30)), (3, None), (4, "..."), (5, "one, two!"), (1, prose(2, 40).upper())]
    items += [(6, " ".join(prose(5, 30_000).split()[20_000:20_050]))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_items(docs, frame).collect()}
    assert got == {(i, 1) for i in (*range(30, 36), None, 50)} | {(43, 5), (44, 5), (45, 6)}
    assert find_items(empty, frame).count() == 0 and find_items(docs, frame.limit(0)).count() == 0


def test_items_with_one_id_or_none_are_found_by_their_texts(spark):
    def runs(text):
        own = WORDS.findall((text or "").translate(SMALL))
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}

    # Made-up items of many sizes: ten share an id, three have none, and two ids have one text.
    texts = [prose(500 + i, n) for i, n in enumerate([6, 9, 12, 20, 30, 45, 60, 90, 200, 1500, 8, 25, 70])]
    items = [(1 if i < 10 else None, t) for i, t in enumerate(texts)] + [(2, texts[0]), (3, texts[0].upper())]
    docs = [(i, f"{prose(900 + i, 40)} {t} {prose(950 + i, 300)}") for i, t in enumerate(texts)]
    docs += [(100 + i, " ".join(t.split()[: int(len(t.split()) * part)]) + " end") for part in (0.5, 0.95) for i, t in enumerate(texts)]
    want = set()
    for doc_id, text in docs:
        for item_id, item in items:
            if len(runs(item) & runs(text)) >= 0.8 * len(runs(item)):
                want.add((doc_id, item_id, len(runs(item))))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["n_shingles"]) for r in found.collect()} == want


def test_license_phrases_match_a_scan_of_all_words(spark, empty):
    # Made-up notices around the phrases.
    texts = ["CC-BY, all rights\nreserved. cc by cc by", "Licensed under the Apache License, Version 2.0!", None, "", "all rights not reserved"]
    texts += [f"{prose(1, 500)} GENERAL public license {prose(2, 500)}", "Permission is hereby kindly granted, free of charge, to any person obtaining a copy of this software"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    rows = licenses.scan_licenses(frame).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = WORDS.findall((texts[r["doc_id"]] or "").translate(SMALL))
        found = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = sorted(i for i, _ in found) or [None]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(found), starts[0], starts[-1])
        assert r["base_labels"] == ",".join(sorted({label for _, label in found})) and 0 <= r["score"] <= 1
    labels = {r["doc_id"]: r["labels"] for r in rows}
    assert (labels[1], labels[4], labels[6]) == ("apache-2.0", "", "mit")
    assert licenses.scan_licenses(empty).count() == 0


def test_quality_on_documents_it_did_not_learn_from(spark, docs, empty):
    # Made-up junk: shouted words and one word over and over.
    rows = []
    for i in range(600):
        text = prose(i, 60)
        rows.append((i, text if i % 3 else " ".join(f"{w.upper()}!!" for w in text.split()) if i % 2 else " ".join([text.split()[0]] * 60)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(frame, labels).collect()}
    assert len(scores) == 600 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert score_documents(docs, labels.limit(0)).count() == len(corpus())
    assert score_documents(empty, labels).count() == 0


def test_templates_without_labelled_pages_are_allowed(spark):
    rules = [Rule("block", "b.com", "/bad/"), Rule("allow", "b.com", "/good/"), Rule("block", "b.com", "/a/b/c/d/e/x/1")]
    urls = [f"http://b.com/bad/{i}" for i in range(40)] + ["http://b.com/good/1", "http://b.com/news/1", "http://b.com/news/today"]
    # Only the seventh segment tells these two groups apart.
    urls += [f"http://b.com/a/b/c/d/e/{kind}/{i}" for kind in "xy" for i in range(10, 20)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r["page_id"]]: r for r in judge_urls(frame, rules).collect()}
    for url in ("http://b.com/news/1", "http://b.com/news/today", "http://b.com/a/b/c/d/e/y/11"):
        assert (got[url]["verdict"], got[url]["blocked_share"]) == ("allow", None), url
    assert got["http://b.com/a/b/c/d/e/y/11"]["template"] == "/a/b/c/d/e/y/*"


def test_labelled_pages_decide_the_rest_of_their_template(spark):
    rules = [Rule("block", "b.com", "/a/b/c/d/e/x/1")]
    urls = [f"http://b.com/a/b/c/d/e/x/{i}" for i in [*range(10, 20), 20]] + ["http://b.com/a/b/c/d/e/y/20"]
    # Words instead of numbers become one branch where there are many.
    urls += [f"http://b.com/w/{'abcdefghijklmnopqrstuvwxyz'[i]}/t" for i in range(26)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r["page_id"]]: r for r in judge_urls(frame, rules).collect()}
    assert [got[f"http://b.com/a/b/c/d/e/{end}"]["verdict"] for end in ("x/20", "y/20")] == ["block", "allow"]
    assert got["http://b.com/w/a/t"]["template"] == "/w/*/t"


def test_only_labelled_templates_are_judged(spark):
    names = ["one", "two", "three", "four", "five", "six", "seven"]
    rules = [Rule("block", "b.com", f"/n/{x}") for x in names[:3]] + [Rule("allow", "b.com", "/n/four")]
    rules += [Rule("block", "b.com", f"/bad/{i}0") for i in range(1, 5)] + [Rule("allow", "b.com", f"/good/{i}0") for i in range(1, 5)]
    urls = [f"http://b.com/n/{x}" for x in names] + [f"http://b.com/{kind}/{i}" for kind in ("bad", "good") for i in (10, 20, 30, 40, 50)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r["page_id"]]: (r["verdict"], r["rule"]) for r in judge_urls(frame, rules).collect()}
    assert [got[f"http://b.com/n/{x}"] for x in names[4:]] == [("allow", None)] * 3
    assert got["http://b.com/bad/50"] == ("block", None) and got["http://b.com/good/50"] == ("allow", None)


def test_rows_without_an_id_of_their_own_link_by_their_own_texts(spark):
    rows, want = [], []
    for k, shared in ((10, None), (20, 99)):
        words = sorted((f"w{k}x{i}" for i in range(400)), key=lambda w: next(shingle_sets([w.encode()], 1))[0])
        # Two texts of one prefix that differ in the rest, and a near copy of one with an id of its own.
        start, one, other = words[:30], words[100:170], words[200:270]
        rows += [(shared, " ".join(start + one)), (shared, " ".join(start + other)), (k, " ".join(start + one[:-1] + words[-1:]))]
        want += [(shared, k), (shared, shared), (k, k)]
    found = link_texts(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"]) for r in found))) == sorted(map(str, want))


def test_notices_need_their_words_in_order(spark):
    # Made-up notices and tables of licences.
    mit = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    texts = {
        "CC BY " * 5: "cc-by",
        "4 0 by 4 cc by under cc licensed under": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        " ".join(reversed([" ".join(mit.split()[i : i + 2]) for i in range(0, 16)])): "",
        "Licensed under CC BY 4.0 " * 3: "cc-by,cc-by-4.0",
        "CC BY " * 5 + "licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        f"free of charge {mit.replace('free', 'now free')}": "mit",
        mit.replace("any ", ""): "mit",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(frame).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_line_filters_grow_with_the_number_of_lines():
    sizes = [line_dedup.filter_size(n) for n in (0, 1, 100_000, 1_000_000, 10_000_000, 10**12)]
    assert sizes == [1 << 20, 1 << 20, 1 << 21, 1 << 24, 1 << 28, 1 << 31]
    draw = random.Random(8)
    keys = [draw.randbytes(16) for _ in range(200_000)]
    repeated = keys[:5_000]  # in the same part or in another one
    parts = [keys[:100_000] + repeated[:2_500], keys[100_000:] + repeated[2_500:]]
    bits = line_dedup.filter_size(200_000)
    bitmap = np.zeros((bits // line_dedup.BLOCK_BITS, line_dedup.BLOCK_BITS // 8), np.uint8)
    for batch in line_dedup.merged_filter(line_dedup.filter_blocks(part, bits) for part in parts):
        bitmap[batch.column(0)[0].as_py()] = np.frombuffer(batch.column(1)[0].as_py(), np.uint8)
    passed = line_dedup.in_bitmap(bitmap.reshape(-1), line_dedup.filter_slots(keys, bits)).all(axis=1)
    assert passed[:5_000].all() and passed[5_000:].mean() < 0.03


def test_whole_licences_are_found_with_small_edits(spark):
    # Made-up documents around real licence texts; the opening words, which are a notice too, are left out.
    draw = random.Random(4)
    texts, want = [], []
    for label, text in licenses.TEXTS.items():
        own = text.split()[20:]
        edited = [w for w in own if draw.random() > 0.02]
        for _ in range(3):
            edited.insert(draw.randrange(len(edited)), "Example")
        shuffled = draw.sample(own, len(own))
        texts += [f"{prose(1, 300)} {' '.join(edited)} {prose(2, 300)}", " ".join(shuffled), " ".join(own[: len(own) // 3])]
        want += [label, "", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame, phrases={}).collect()}
    assert [got[i]["labels"] for i in range(len(texts))] == want
    assert all(0.6 <= r["score"] < 1 for r in got.values() if r["labels"])
