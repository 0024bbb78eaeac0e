"""Chat repair, vector search and phrase mining against brute-force versions."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollflow.llm import collocations, vector_search
from enrollflow.llm.chat_repair import repair_conversations
from enrollflow.llm.collocations import mine_collocations
from enrollflow.llm.vector_search import search_vectors

TURNS = "conv_id long, turn long, role string, text string, cost string, copy int"


def made_up_conversations():
    """Made-up turns: every kind of fault, unknown roles, nulls, equal and missing numbers."""
    draw = random.Random(3)
    texts = ["ok.", "Yes!", "no", " \t", "", None, "why? ", "a\nb."]
    rows = [
        (conv, draw.choice([i, i, i, i + 2, None]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts))
        for conv in range(150)
        for i in range(draw.randint(1, 5))
    ]
    return rows + [(-1, 0, "system", "Hi."), (-2, 5, "user", "é" * 5000 + "."), (None, 0, "user", "a."), (None, 1, "assistant", "b.")]


def cheapest_repair(turns):
    """All edits tried: inserts before every turn and at the end, at most two at a place."""
    options, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        own = [("D", 3, None)]
        if fault in (None, "truncated"):
            more = int(fault == "truncated")
            own += [("K", more, f"{role}:{text}"), ("R", 2 + more, f"user:{text}"), ("R", 2 + more, f"assistant:{text}")]
        inserts = [("", 0, ())] + [("I" * n, 2 * n, x) for n in (1, 2) for x in product(("user:", "assistant:"), repeat=n)]
        options.append((fault, [(i[0] + o[0], i[1] + o[1], [*i[2], *([o[2]] if o[2] is not None else [])]) for i in inserts for o in own]))
    ends = [("", 0, [])] + [("I" * n, 2 * n, list(x)) for n in (1, 2) for x in product(("user:", "assistant:"), repeat=n)]
    found = {"": (0, "", [])}  # cheapest for each order of roles so far
    for _, own in [*options, (None, ends)]:
        after = {}
        for order, (cost, audit, lines) in found.items():
            for label, more, new in own:
                now = order + "".join(line[:1] if line[0] != ":" else "?" for line in new)
                if re.fullmatch("s?(ua)*u?", now):
                    now = re.sub("(ua)+", "ua", now)
                    after[now] = min(after.get(now, (10**9,)), (cost + more, audit + label, lines + new))
        found = after
    best = min(v for k, v in found.items() if re.fullmatch("(s?(ua)+)?", k))
    return [f for f, _ in options], best


def test_chat_repair_is_the_cheapest(spark):
    rows = made_up_conversations()
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(4)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        own = [(t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv]
        own.sort()
        faults, (cost, audit, lines) = cheapest_repair(own)
        assert (row["cost"], row["audit"]) == (cost, audit), own
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for _, role, _ in own]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in own if t >= 0}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_chat_repair_of_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


VECTORS = "vec_id long, embedding array<float>, score string, rank int"


@pytest.mark.parametrize("block", [8192, 60])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(300, 12)), 1e-20 * draw.normal(size=(5, 12)), 1e15 * draw.normal(size=(5, 12))]).astype(np.float32)
    x[100:150] = x[100]
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [1.0] * 11 + [None]), (1060, [float("nan")] * 12), (1080, [float("inf")] * 12), (1100, [2.0, 1.0])]
    rows += [(i, v, "x", 0) for i, v in odd] + [rows[40]]
    got = search_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 20 == 0, k=7).collect()
    own = [(i, np.array(v, np.float64)) for i, v, _, _ in rows if v is not None and len(v) == 12 and i < 1000]
    want = []
    for at, (query_id, query) in enumerate(own):
        if query_id % 20 == 0:
            scores = sorted((-np.einsum("i,i->", query, v), i) for other, (i, v) in enumerate(own) if other != at)[:7]
            want += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(w[:3] for w in want)
    assert np.allclose(sorted(r["score"] for r in got), sorted(w[3] for w in want), rtol=1e-12)


def test_vector_search_of_no_vectors(spark):
    assert search_vectors(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def phrases_by_counting(docs, least, kept):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        found = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [own[x] for x in own if len(x) > len(phrase) and own[x] >= least and phrase in (x[:2], x[1:])] if len(phrase) == 2 else []
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("ranked, dense, held", [(1 << 20, 1 << 17, 4_000_000), (1 << 11, 5, 300), (1 << 10, 1, 100)])
def test_phrases_match_counting(spark, monkeypatch, ranked, dense, held):
    for name, value in {"RANKED": ranked, "DENSE": dense, "HELD_PAIRS": held, "HELD_WORDS": held}.items():
        monkeypatch.setattr(collocations, name, value)
    # Made-up texts of few words, so that phrases repeat, and of many others.
    draw = random.Random(9)
    words = ["Le", "é", "ñu", "ab", "Big", "cat", "new", "york", "c++", "x\x00y"]
    text = lambda n: "".join(draw.choices(words, [9, 8, 7, 6, 5, 4, 3, 3, 2, 1])[0] + draw.choice(["  ", " ", " ", "\t", " ", ", ", ".\n"]) for _ in range(n))
    docs = [(draw.choice(["en", "fr", None]), text(draw.randint(0, 60))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("xx", " .. "), ("fr", "new york " * 3000), (None, "rare " + text(5))]
    docs += [("en", " ".join(f"w{draw.randint(0, 40)}" for _ in range(4000)))]
    frame = spark.createDataFrame([(i, lang, t, 0) for i, (lang, t) in enumerate(docs)], "doc_id long, lang string, text string, n int")
    got = mine_collocations(frame.repartition(4), kept=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == phrases_by_counting(docs, 10, 60)


def test_phrases_of_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "doc_id long, lang string, text string, n int")).collect() == []
