"""CSV files that are read in splits of a few lines, against a plain reading of the whole text."""

import random

import pytest

from hitparade.plans import delivery
from hitparade.sources import export_files, split_csv
from tests.conftest import duck
from tests.rowcompare import assert_same


def plain_records(text: str) -> list[list[str]] | None:
    """One character at a time; None if a quoted field never ends."""
    text = text.removeprefix("﻿") + "\n"
    records, fields, field, quoted, began, at, record_at = [], [], "", False, False, 0, 0
    while at < len(text):
        c = text[at]
        if quoted and text.startswith('""', at):
            field, at = field + '"', at + 1
        elif quoted:
            field, quoted = field + c.replace('"', ""), c != '"'
        elif c == '"' and not began:
            quoted = began = True
        elif c in ",\n":
            line = text[record_at:at]
            fields.append(field[:-1] if c == "\n" and line.endswith("\r") else field)
            field, began = "", False
            if c == "\n":
                records += [] if line in ("", "\r") else [fields]
                fields, record_at = [], at + 1
        else:
            field, began = field + c, True
        at += 1
    return None if quoted else records


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(n) for n in names]
    for name, size in zip(names, ("37", "1")):
        spark.conf.set(name, size)
    yield
    for name, size in zip(names, old):
        spark.conf.set(name, size)


def test_records_do_not_depend_on_splits(spark, scratch_dir, small_splits):
    rng = random.Random(6)
    texts = []
    for n in range(12):  # made-up fields with stray quotes, a lone CR, line breaks and text after a closing quote
        odd = ["a", "", 'say "x"', "é b", "1\r2", '5" disc', '"q"', '"q,\n\n""r"""', '"a\r\nb\n\n\nc"', '"a"b', '"a" "b', '""', '"', "\\"]
        odd = odd[:12] + odd[13:] if n < 9 else odd
        ends = rng.choice(["\n", "\r\n"])
        texts.append("﻿" * (n % 2) + ends.join(",".join(rng.choices(odd, k=rng.randint(1, 4))) for _ in range(25)) + rng.choice(["", ends, ends * 3]))
    for n, text in enumerate(texts):
        with open(f"{scratch_dir}/{n}.csv", "w", newline="") as file:
            file.write(text)
    records, unclosed = split_csv.read_records(spark, scratch_dir)
    number = lambda path: int(path.rpartition("/")[2].removesuffix(".csv"))
    got = {}
    for r in records.orderBy("pos").collect():
        got.setdefault(number(r.file), []).append((r.pos, r.fields))
    bad = {number(r.file) for r in unclosed.collect()}
    for n, text in enumerate(texts):
        want = plain_records(text)
        assert (n in bad) == (want is None)
        assert got.get(n, []) == list(enumerate(want or []))
    assert split_csv.lines_of(spark, scratch_dir).select("file", "start").distinct().count() > 50 and len(bad) < 6


def test_text_after_a_quote_and_a_lone_return_stay_in_the_field(spark, scratch_dir):
    header = "title,rank,date,artist,url,region,chart,trend,streams"
    files = spark.createDataFrame([(1, f'{header}\n"a"b,1\nx\ry,2\n')], "export_id long, content string")
    export_files.write_files(files, f"{scratch_dir}/files")
    rows = export_files.typed(export_files.read_files(spark, f"{scratch_dir}/files"), "pos").orderBy("pos").collect()
    assert [(r.pos, r.title, r.rank) for r in rows] == [(0, "ab", 1), (1, "x\ry", 2)]


def test_one_file_gives_back_every_row(spark, scratch_dir):
    rows = [(t, n, None, 'x,"y"', "\\", " r ", "c\r\nd", "é", None) for n, t in enumerate(["a\n\nb", '"', "", "NA", "﻿z", "a\rb", "\r", "\n", ",", None])]
    rows += [(None,) * 9] * 2
    schema = "title string, rank long, date string, artist string, url string, region string, chart string, trend string, streams long"
    export_files.write_one_file(spark.createDataFrame(rows, schema), f"{scratch_dir}/out/charts.csv")
    back = export_files.typed(export_files.named_fields(*split_csv.read_records(spark, f"{scratch_dir}/out/charts.csv"))).collect()
    want = [tuple(None if x in ("", "NA") else x for x in r) for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)
    with pytest.raises(FileExistsError):
        export_files.write_one_file(spark.createDataFrame(rows, schema), f"{scratch_dir}/out/charts.csv")


def test_one_file_is_not_gathered_in_one_task(spark, scratch_dir, monkeypatch):
    rows = spark.range(0, 1000, 1, 4).selectExpr("concat('é', id) AS title")
    monkeypatch.setattr(type(rows), "repartition", None)
    export_files.write_one_file(rows, f"{scratch_dir}/charts.csv")
    with open(f"{scratch_dir}/charts.csv", encoding="utf-8") as written:
        assert written.read().splitlines() == ['"title"', *(f'"é{n}"' for n in range(1000))]


def test_the_whole_history_survives_small_splits(spark, sf001):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        assert_same(delivery.charts_file_export(spark, sf001).toPandas(), duck(sf001, delivery.CHARTS_FILE_EXPORT_SQL))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
