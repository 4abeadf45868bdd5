"""The training-data operators on small made-up rows: brute force, round trips, held-out accuracy and odd rows."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hitparade.llm import (context_tree, decontamination, language, licences, main_text, packing, passages, quality_rules,
                           set_join, token_blocks)
from hitparade.llm.storage import stored
from hitparade.llm.tokens import ChunkEncoder, tokenizer_json
from hitparade.llm.wordhash import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"
WORDS = [a + b for a in "ba ke li mo nu pa ri so tu ve".split() for b in "dor fen gar hin jul kam lor mis nat pol".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


TEXTS = {1: None, 2: "", 3: " \t\n ", 4: "one", 5: prose(1, 120), 6: prose(1, 120), 7: prose(1, 118) + " changed", 8: prose(2, 30_000),
         9: "A\x0bb A\rb A b A b\n\nA b\nA b", 10: "É" * 50 + " x" * 80, 11: prose(3, 90), 12: prose(3, 90) + "\n" + prose(4, 4)}


@pytest.fixture(scope="module")
def docs(spark):
    """``id`` is an extra column; rows and their texts repeat."""
    return spark.createDataFrame([(k, t, "xx", None, None, "extra") for k, t in TEXTS.items()], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures_equal_brute_force(docs):
    for r in quality_rules.measures(docs).select("doc_id", "measures.*").collect():
        text, w = TEXTS[r.doc_id] or "", words(TEXTS[r.doc_id])
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(lines) - len(set(lines)))


def test_rules_keep_prose_and_reject_noise(spark):
    rows = [(n, prose(n, 200), None, None, None, "") for n in range(40)]
    rows += [(100 + n, prose(n, 200).replace(" ", "*** "), None, None, None, "") for n in range(4)]
    rows += [(200 + n, prose(n, 200).upper().replace(" ", "!! "), None, None, None, "") for n in range(4)]
    rows += [(300 + n, prose(n, 30), None, None, None, "") for n in range(4)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), *range(300, 304)] and kept.columns[-1] == "id"


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    item = prose(50, 30)
    changed = item.upper().split()
    changed[7] = changed[19] = "other"
    rows = [(20, prose(51, 50) + " " + item), (21, " ".join(changed)), (22, prose(52, 300)), (23, None)]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(1, item), (1, item), (2, None), (3, "few words")], "item_id int, text string"))
    assert {(r.doc_id, r.item_id): r.overlap for r in found.collect()} == {(20, 1): 30, (21, 1): 24}


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_benchmark_joins_of_any_size_find_the_same(spark, broadcast_bytes):
    """Also with null ids, two texts under one id, and a document that begins or ends inside an item."""
    item, other = prose(80, 40), prose(81, 25)
    rows = [(None, item), (1, prose(82, 60)), (1, other), (2, " ".join(item.split()[15:])), (3, " ".join(item.split()[:20]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, other), (None, other)], "item_id int, text string")
    limits = [f"spark.sql.{kind}autoBroadcastJoinThreshold" for kind in ("", "adaptive.")]
    before = [spark.conf.get(name, None) for name in limits]
    try:
        for name in limits:
            spark.conf.set(name, broadcast_bytes)
        found = {(r.doc_id, r.item_id): r.overlap for r in decontamination.contaminated(texts, items).collect()}
        assert found == {(None, 1): 40, (1, 1): 25, (1, None): 25, (2, 1): 25, (3, 1): 20}
        assert decontamination.contaminated(texts.limit(0), items).count() == decontamination.contaminated(texts, items.limit(0)).count() == 0
    finally:
        for name, value in zip(limits, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_short_benchmark_items_are_found(spark):
    items = {1: prose(60, 15), 2: prose(61, 8), 3: prose(62, 5), 4: "two words"}
    changed = items[1].split()
    changed[5] = changed[9] = "other"
    texts = {1: f"{prose(70, 40)} {' '.join(changed)} {prose(71, 40)}", 2: f"{prose(72, 40)} {items[2]} {prose(73, 9)}", 3: items[3],
             4: "Two words!", 5: "some two words", 6: prose(74, 500), 7: " ".join(items[2].split()[:5]) + " " + prose(75, 30)}
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                         spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert {(r.doc_id, r.item_id): r.overlap for r in found.collect()} == {(1, 1): 9, (2, 2): 8, (3, 3): 5, (4, 4): 2}


def test_a_huge_word_leaves_the_hashes_of_others_alone():
    ordinary, huge = prose(80, 20_000).encode(), b"Qk1" * 200_000
    alone = word_hashes(ordinary)
    for text in (ordinary + b" " + huge + b" " + ordinary, ordinary + b"\n" + huge + b"\r" + ordinary):
        got = word_hashes(text)
        assert (got == np.concatenate([alone, word_hashes(huge), alone])).all() and len(got) == 40_001


def test_components_equal_brute_force(docs):
    sets = {}
    for k, text in TEXTS.items():
        w = words((text or "").lower())
        sets[k] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    reach = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                reach[b] = min(reach[b], reach[a])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_texts(docs, 90, 3).collect()}
    assert got == {k: (len(sets[k]), reach[k]) for k in sets} and reach[7] == 5
    assert set_join.similar_texts(docs.limit(0), 90, 3).count() == 0


@pytest.mark.parametrize("percent,width", [(80, 5), (90, 3)])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, percent, width):
    """Edited copies on both sides of the threshold, over a passage that many texts share."""
    rng, shared = random.Random(7), prose(99, 60)
    texts = {}
    for family in range(40):
        base = (shared + " " + prose(family, rng.randint(6, 200))).split()[0 if family % 2 else 60:]
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(edited + prose(len(texts), 2).split() * rng.randint(0, 3))
    sets = {k: {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} for k, w in ((k, words(t)) for k, t in texts.items())}
    reach = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and reach[a] != reach[b]:
                low, high = sorted((reach[a], reach[b]))
                reach = {k: low if v == high else v for k, v in reach.items()}
    rows = set_join.similar_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), reach[k]) for k in sets}


def test_ids_survive_blocks_files_and_packing(spark, docs, scratch_dir):
    rng = np.random.default_rng(1)
    for ids in (np.array([9]), np.where(rng.random(3000) < 0.05, 2 ** 32 - 1, rng.integers(0, 300, 3000))):
        ids = ids.astype(np.uint32)
        assert (token_blocks.unpack(token_blocks.pack(ids), len(ids)) == ids).all()
    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 0)):
        definition = tokenizer_json(None, name)
        whole = Tokenizer.from_str(definition)
        odd = ["  a\t b  \n\n c ", "\x1c a", "don't  stop<|endoftext|> b", "ΣΑΣ. ü̈", ""]
        assert [x.tolist() for x in ChunkEncoder(definition).encode(odd)] == [whole.encode(t, add_special_tokens=False).ids for t in odd]
        want = {k: np.array([*whole.encode(t or "", add_special_tokens=False).ids, end], "<u4") for k, t in TEXTS.items()}
        if end:
            token_blocks.write_tokens(docs, f"{scratch_dir}/ids", definition, end)
            at = 0
            for r in token_blocks.read_tokens(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect():
                assert (r.start, bytes(r.ids)) == (at, want[r.doc_id].tobytes())
                at += r.n_tokens
            continue
        rows = packing.placed(stored(packing.token_pieces(docs, definition, end), "pieces")).orderBy("sequence_id", "offset").collect()
        place = {}
        for r in rows:
            assert r.offset == place.get(r.sequence_id, 0) and bytes(r.ids) == want[r.doc_id][r.start:r.start + r.length].tobytes()
            place[r.sequence_id] = r.offset + r.length
        assert max(place.values()) <= 2048 and len(place) == -(-sum(map(len, want.values())) // 2048)


def test_language_of_held_out_texts(spark, docs):
    make = lambda seed, lang: prose(seed, 40) if lang == "aa" else prose(seed, 40)[::-1]
    model = language.fit([(lang, make(n, lang)) for n in range(60) for lang in ("aa", "bb")])
    rows = spark.createDataFrame([(lang, make(900 + n, lang)) for n in range(20) for lang in ("aa", "bb")] + [("und", None), ("und", "12 !")],
                                 "lang string, text string")
    assert language.predicted(rows, model, [F.col("lang")]).filter("lang <> lang_pred").count() == 0


def test_passage_model_slopes_and_held_out_scores(spark):
    bad = lambda n: prose(n, 100) + "\n" + prose(n, 150).replace(" ", "## ")
    bags = [passages.described(t.encode()) for n in range(80) for t in (prose(n, 250), bad(n))]
    model = passages.fit(bags, [1, 0] * 80, epochs=15)
    rows = spark.createDataFrame([(t, y) for n in range(200, 220) for t, y in ((prose(n, 250), 1), (bad(n), 0))] + [(None, None)], "text string, y int")
    scores = passages.scored(rows, model, [F.col("y")]).collect()
    assert all((r.score > 0.5) == (r.y == 1) for r in scores if r.y is not None) and len(scores) == 41
    x, starts, y = np.concatenate(bags[:4]).astype(float), np.cumsum([0, *map(len, bags[:3])]), np.array([1, 0, 1, 0])
    fresh = passages.PassageModel(3)
    slope = fresh.gradient(x, starts, y)["U"][2, 3]
    loss = lambda: -np.log(np.where(y == 1, p := fresh.forward(x, starts)[0], 1 - p)).mean()
    fresh.weights["U"][2, 3] += 1e-5
    up = loss()
    fresh.weights["U"][2, 3] -= 2e-5
    assert abs((up - loss()) / 2e-5 - slope) < 1e-6


def test_classifier_stage_learns_bad_documents_that_no_longer_reach_it(spark, scratch_dir):
    bad = lambda n: prose(n, 100) + "\n" + prose(n, 150).replace(" ", "## ")
    rows = [(2 * n + y, prose(n, 250) if y else bad(n)) for n in range(100) for y in (0, 1)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows if k < 160], "doc_id long, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    reached = spark.createDataFrame(rows[160:], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.good_by_passages(spark, reached, scratch_dir).collect()) == list(range(161, 200, 2))
    rare = passages.both_values(labels.filter("quality = 1 or doc_id < 6"), "quality", most=20)
    assert Counter(r.quality for r in rare.collect()) == {0: 3, 1: 10}


def test_text_probability_counts_and_sums_to_one(docs):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    got = {r.doc_id: r for r in context_tree.text_scores(docs, F.col("doc_id") != 11).collect()}
    counts = Counter(w for k, t in TEXTS.items() if k != 11 for w in [*words(low(t)), None])
    total = sum(counts.values())
    for k, text in TEXTS.items():
        own = [*words(low(text)), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[k].n_tokens, got[k].train_tokens) == (len(own), total) and got[k].score < 0
        assert got[k].base_score == pytest.approx(base, rel=1e-6)
    keys = np.unique(np.concatenate([context_tree.runs([b"the cat \n"])[0], (context_tree.runs([b"the c"])[0][-1] >> 8 << 8) + np.arange(256)]))
    nodes = np.unique(np.concatenate([keys >> 32 << 8 | 1 << i | (keys & 255) >> (8 - i) for i in range(8)]))
    top = nodes, np.repeat([[0.1], [0.8], [0.4]], len(nodes), axis=1)
    assert (10 ** context_tree.predictions(keys, np.ones(len(keys)), top)[np.isin(keys >> 8, context_tree.runs([b"the c"])[0][-1] >> 8)]).sum() == pytest.approx(1)


def plain_tree_score(training: list[bytes], text: bytes) -> float:
    """Log10 probability of a text, from one dictionary of all contexts."""
    seen = defaultdict(lambda: [0, 0])

    def choices(t: bytes):
        t = b"\n" * context_tree.DEPTH + t
        for at in range(context_tree.DEPTH, len(t)):
            for i in range(8):
                yield [(t[at - depth:at], 1 << i | t[at] >> (8 - i)) for depth in range(context_tree.DEPTH + 1)], t[at] >> (7 - i) & 1

    for t in training:
        for path, bit in choices(t):
            for node in path:
                seen[node][bit] += 1
    below = defaultdict(list)
    for context, node in seen:
        if context:
            below[context[1:], node].append((context, node))

    @lru_cache(None)
    def weigh(node) -> tuple[float, float]:
        zeros, ones = seen[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        if len(node[0]) == context_tree.DEPTH:
            return own, 1.0
        total = np.logaddexp(own, sum(weigh(n)[0] for n in below[node])) - math.log(2)
        return total, math.exp(own - math.log(2) - total)

    score = 0.0
    for path, bit in choices(text):
        known = [n for n in path if n in seen] or path[:1]
        one = None
        for node in reversed(known):
            zeros, ones = seen.get(node, (0, 0))
            here = (ones + 0.5) / (zeros + ones + 1)
            stop = weigh(node)[1] if node in seen else 1.0
            one = here if one is None else stop * here + (1 - stop) * one
        score += math.log10(one if bit else 1 - one)
    return score


def test_text_probability_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 300)  # several blocks and owners
    texts = {k: " ".join(prose(k, 12).split()) for k in range(8)} | {8: None, 9: "the the the", 10: "Ünï 水 qqqq"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_tree.text_scores(rows, F.col("doc_id") % 3 != 1).collect()}
    training = [context_tree.coded(t) for k, t in texts.items() if k % 3 != 1]
    assert got == {k: pytest.approx(plain_tree_score(training, context_tree.coded(t)), rel=1e-5) for k, t in texts.items()}


PAGE = ('<html><head><title>T</title><script>var a="</p> words words";</script></head><body><nav><ul><li><a href=x>Home page</a></li>'
        '<li><a href=y>All news</a></li></ul></nav><div class="ad">Buy this now</div><article><h1>Fish &amp; <i>chips</i></h1><p>One  two\n three '
        'four<br><p>Five six seven<div class="comments"><p>nice one</div></article><footer>Legal words</footer>')


def test_main_text(spark):
    costs = main_text.tag_costs([PAGE])
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>"), (4, "<div class='ad'>x")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(rows, costs, [F.col("page_id")]).collect()}
    assert got == {1: "Fish & chips\nOne two three four\nFive six seven", 2: "", 3: "", 4: ""}


def test_main_text_around_furniture_and_in_oddly_named_elements():
    costs = {"p": 0.1, "h1": 0.1, "h2": 0.1, "div": 9.0, "a": 9.0}
    article = "<h1>Short title</h1>{}<p>" + "word " * 60 + "</p>{}<p>Closing words here</p>"
    want = "Short title\n" + ("word " * 60).strip() + "\nClosing words here"
    advert = '<div class="ad"><a href="x">Buy this</a></div>'
    assert main_text.extract("<article>" + article.format(advert, advert) + "</article>", costs) == want
    plain = article.format("", "")
    for page in (f'<body class="no-sidebar">{plain}</body>', f'<html id="menu"><body class="nav has-sidebar">{plain}</body></html>',
                 f"<form action=x>{plain}</form>", f'<form><div class="side"><main>{plain}</main></div></form>',
                 plain.replace("<h1>", '<h1 id="side-effects">'), plain.replace("<h1>", '<h1 class="banner">')):
        assert main_text.extract(page, costs) == want
    comment = '<div class="comments"><article>' + "nice " * 20 + "</article></div>"
    assert main_text.extract(f"<article>{plain}</article>{comment}", costs) == want
    assert main_text.extract('<p class="social-share">Share this<p>Real text', costs) == "Real text"


def test_licences_are_stated_or_inherited(spark):
    files = [("a/x.txt", "hi\nLicensed under the Apache License, Version 2.0."), ("a/LICENSE", "Released under the MIT License."),
             ("a/b/c/y.txt", None), ("a/b/c/y.txt", ""), ("z.txt", "none"), (None, "x")]
    got = licences.file_licences(spark.createDataFrame(files, "path string, text string"), licences.templates(spark))
    assert {r.path: (r.licence, r.stated_in) for r in got.collect()} == {
        "a/x.txt": ("Apache-2.0", "a/x.txt"), "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/y.txt": ("MIT", "a/LICENSE"),
        "z.txt": (None, None), None: (None, None)}


def test_common_licence_statements_are_recognised(spark):
    wrap = lambda text, mark="": "\n".join(mark + text[i:i + 70] for i in range(0, len(text), 70))
    bsd2, bsd3 = (next(t for name, t in licences.TEXTS if name == x and len(t) > 500) for x in ("BSD-2-Clause", "BSD-3-Clause"))
    gnu = next(t for name, t in licences.TEXTS if name == "GPL-3.0" and "redistribute" in t)
    files = {"a/x.c": ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), "b/x.c": ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"),
             "c/COPYING": ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n" + prose(1, 300)),
             "d/COPYING": ("GPL-2.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n" + prose(1, 300)),
             "e/LICENSE": ("MPL-2.0", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions"),
             "f/LICENSE": ("BSD-2-Clause", "Copyright (c) 2020, Some One\n\n" + wrap(bsd2)),
             "g/LICENSE": ("BSD-3-Clause", "Copyright (c) 2020, Some One\n\n" + wrap(bsd3)),
             "h/x.py": ("BSD-2-Clause", wrap(bsd2, "# ") + "\n\nimport os\n"), "i/x.py": ("GPL-3.0", wrap(gnu, "# ") + "\n#\n# More.\nimport os"),
             "c/y.c": ("GPL-3.0", "int y;"), "j/x.txt": (None, "A driving licence is needed here, and permission of the owner.")}
    rows = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    got = licences.file_licences(rows, licences.templates(spark)).collect()
    assert {r.path: r.licence for r in got} == {path: name for path, (name, _) in files.items()}
