"""Furniture names and broken markup of web pages; pipeline stages on awkward tables. All rows are made up."""

import time

import numpy as np
import pytest

import corpus_pipeline
from hitparade.llm import main_text, passages
from tests.llm.test_operators import prose

COSTS = {"p": 0.1, "h1": 0.1, "div": 9.0, "a": 9.0}


@pytest.mark.parametrize("name", ["comment-list", "reader-comments", "post-comments", "user-comments", "ad-slot", "ad-container", "main-menu",
                                  "site-footer", "sidebar-left", "related-posts", "cookie-bar", "newsletter-signup", "adSlot", "ad-300x250"])
def test_furniture_goes_by_its_name(name):
    page = f"<article><p>{'word ' * 30}</p><div class='{name}'><p>{'other ' * 9}</p></div><p>The end</p></article>"
    assert main_text.extract(page, COSTS) == ("word " * 30).strip() + "\nThe end"


@pytest.mark.parametrize("name", ["no-sidebar", "side-effects", "has-menu", "with-footer", "content-sidebar-wrap", "download", "loading", "health-related"])
def test_other_names_stay(name):
    assert main_text.extract(f"<div class='{name}'><p>{'word ' * 30}</p></div>", COSTS) == ("word " * 30).strip()


@pytest.mark.parametrize("broken", ["<a ", "<script ", "</", "<!x ", "<div></b>", '<a "', "<a 'x", "<", "<p", "<div>"])
def test_broken_markup_takes_no_longer_per_byte(broken):
    began = time.process_time()
    main_text.extract(broken * (400_000 // len(broken)), COSTS)
    assert time.process_time() - began < 10


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:4])
def test_stages_keep_the_documents_own_columns(spark, scratch_dir, name, stage):
    rows = [(k, prose(k, 200), None if k % 5 else "x", k / 10, k, False, "m", 0.0, True) for k in range(60)] + [(99, None) + (None,) * 7]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd name` string, score double, n_shingles long, kept boolean, measures string, "
                                       "posterior double, base_failed boolean")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, prose(1000, 40))], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = stage(spark, docs, scratch_dir)
    assert got.dtypes == docs.dtypes and {tuple(r) for r in got.collect() if r.doc_id < 60} == set(rows[:60])
    assert stage(spark, docs.limit(0), scratch_dir).count() == 0


def test_one_label_value_is_every_score():
    bags = [passages.described(prose(k, 50).encode()) for k in range(4)]
    for labels, want in (([1] * 4, 1.0), ([0] * 4, 0.0)):
        assert passages.fit(bags, labels).forward(bags[0], np.zeros(1, np.int64))[0][0] == pytest.approx(want)
    assert passages.fit([], []).forward(bags[0], np.zeros(1, np.int64))[0][0] == 0.5
