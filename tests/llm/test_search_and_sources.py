"""Vector search, fill-in-the-middle texts and source divergence against plain brute force, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hitparade.llm import divergence, fill_middle, vector_search

SPACE, WORD = r"\x20\x09-\x0D", r"[^\x20\x09-\x0D]"


def vectors(n: int) -> list[tuple]:
    """Few different values, so that scores tie; some rows can't be compared."""
    rng = random.Random(3)
    rows = [(k, [rng.choice([-1.5, 0.0, 0.25, 0.0009, 1.0]) for _ in range(6)], "extra") for k in range(n)]
    rows[5] = (5, rows[4][1], None)
    rows[7:13] = [(7, None, ""), (8, [], ""), (9, [1.0, None], ""), (10, [float("nan"), 1.0], ""), (11, [float("-inf")], ""), (12, [2.0], "")]
    return rows


@pytest.mark.parametrize("block", [3, 8192])
def test_nearest_vectors_equal_a_full_ranking(spark, block):
    rows = vectors(300)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, weights string").repartition(5)
    df = df.select("vec_id", vector_search.whole_weights(df["embedding"], 1024).alias("weights"))
    whole = {k: [math.floor(1024 * float(np.float32(x))) for x in v] for k, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (k for k in whole if k % 4 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(scores[:10], 1)}
    got = vector_search.nearest(df.filter("vec_id % 4 = 0"), df, 10, block).collect()
    assert len(got) == len(want) and {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(1, [3]), (1, [2]), (2, [5]), (3, [7]), (3, [7]), (None, [1])], "vec_id long, weights array<long>")
    got = vector_search.nearest(df.filter("vec_id = 1"), df).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 3, 14), (2, 3, 14), (3, 2, 10)]
    assert vector_search.nearest(df.limit(0), df).count() == vector_search.nearest(df, df.limit(0)).count() == 0


def test_wide_and_mostly_empty_vectors(spark):
    rng = random.Random(4)
    rows = [(k, [rng.choice([0] * 9 + [k % 5 + 1]) for _ in range(rng.randint(0, 40))]) for k in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    want = {(q, n, k, -s) for q, a in rows for n, (s, k) in enumerate(sorted(
        (-sum(x * y for x, y in zip(a, b)), k) for k, b in rows if k != q)[:3], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.nearest(df, df, 3).collect()} == want


TEXTS = [None, "", " ", "\n\t ", "one", " lead", "trail ", "a b\x0bc  d\n", "é ü 漢字  x", "has <P> in it " * 5, "ends <M>", "word " * 40_000 + "\n",
         "x" * 200_000 + " y " + "z" * 70_000] + [" ".join(str(k) * (k % 7 + 1) for k in range(n)) for n in range(2, 90)]


def test_middles_move_and_return(spark):
    df = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(TEXTS)] + [(None, "no id at all", "", 0)],
                               "doc_id long, text string, form string, n int")
    texts = fill_middle.framed(df)
    outputs = fill_middle.rearranged(texts, 42, 50, 80)
    digests = {r.doc_id: r for r in fill_middle.digests(outputs).collect()}
    forms = Counter()
    for r in outputs.collect():
        text = "no id at all" if r.doc_id is None else TEXTS[r.doc_id] or ""
        units = re.findall(f"[{SPACE}]*{WORD}+|[{SPACE}]+", text)
        h = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n, r.form, fill_middle.text_of(r.output)) == (len(units), form, want)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert fill_middle.text_of(fill_middle.restored(r.output, r.form)) == text
        d = digests[r.doc_id]
        assert (d.output_sha256, d.restored_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (want, text))
        forms[form] += 1
    assert len(digests) == len(TEXTS) + 1 and min(forms.values()) >= 5 and fill_middle.digests(fill_middle.rearranged(texts.limit(0))).count() == 0


def test_only_frames_with_a_cut_are_unpacked(monkeypatch):
    text = b"word " * 100_000
    units, chars, frames = fill_middle.frames_of(text)
    opened = []
    monkeypatch.setattr(fill_middle, "decompress", lambda x, f=fill_middle.decompress: opened.append(x) or f(x))
    head, tail, before = fill_middle.split(units, chars, frames, 40_000)
    assert len(frames) > 5 and len(opened) == 1 and before == len("word " * 40_000) - 1
    assert fill_middle.text_of(head + tail).encode() == text


def brute_divergence(rows, min_docs, top):
    docs = [((lang or ""), (source or ""), [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for lang, source, text in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for d in own for t in set(d[2]))
        kept = [t for t in held if held[t] >= min_docs]
        counts = {s: Counter(t for d in own if d[1] == s for t in d[2]) for s in {d[1] for d in own}}
        counts[None] = Counter(t for d in own for t in d[2])
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = sorted((-sum(abs(p[s][t] - p[r][t]) for t in kept), r.encode()) for r in counts if r not in (None, s))
            terms = sorted((p[None][t] - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t])[:top]
            out |= {(lang, s, part, i.decode(), -v, n) for part, found in (("pair", pairs), ("term", terms)) for n, (v, i) in enumerate(found, 1)}
    return out


def test_sources_differ_as_in_a_plain_count(spark, monkeypatch):
    rng = random.Random(5)
    common = ["a", "I", "of", "abcdefgh", "abcdefghi", "ABCDEFGH", "abcdefghijklmnopq", "abcdefghijklmnopqr", "été", "漢字", "x1y", "é" * 9, "don't"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "ß", None]), " ".join(rng.choices(common, range(1, 14), k=rng.randint(0, 60))))
            for _ in range(400)]
    rows += [("xx", "lone", None), ("xx", "other", "12 34"), ("en", "silent", ""), ("en", "s1", "long" * 3000), ("yy", "s1", "rare")]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, value int").repartition(3)
    monkeypatch.setattr(divergence, "SHARD_BYTES", 2000)
    for min_docs, top in ((30, 50), (1, 2)):
        got = divergence.divergence(df, min_docs, top).collect()
        want = brute_divergence(rows, min_docs, top)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert divergence.divergence(df.limit(0)).count() == 0


def test_pointers_sort_like_their_terms():
    text = "b a ab abcdefgh abcdefghij abcdefgh abcdefghia é a zz".encode()
    starts, sizes, doc = divergence.term_pointers(np.frombuffer(text, np.uint8), np.array([0, 4, 4, len(text)]))
    order, new = divergence.sorted_runs(np.frombuffer(text, np.uint8), starts, sizes)
    terms = [text[a:a + n] for a, n in zip(starts, sizes)]
    assert [terms[k] for k in order] == sorted(terms) and new.sum() == len(set(terms)) and doc.tolist() == [0, 0] + [2] * (len(terms) - 2)
