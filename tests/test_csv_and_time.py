"""Hand-written CSV lines and files, and results that do not depend on the session's time zone."""

import pytest
from pyspark.sql import functions as F

from hitparade.plans import charts
from hitparade.sources import chart_lines, export_files

HEADER = "title,rank,date,artist,url,region,chart,trend,streams"


def parsed(spark, *lines, header=HEADER):
    rows = [(1, n + 1, line) for n, line in enumerate([header, *lines])]
    found = chart_lines.parse_lines(spark.createDataFrame(rows, "file_id long, line_no int, line string"))
    return {r.line_no - 2: r for r in found.collect()}


def test_lines_with_empty_long_and_broken_fields(spark):
    title = "x, " * 50_000 + 'y""z'
    got = parsed(spark, ",1,2024-01-01,A,u,Chile,top,SAME_POSITION,5", ",,,,,,,,", f'"{title}",2,d,A,u,r,c,t,6',
                 "T,3,d,A,u,r,c,t,12\r", '"T,4,d,A,u,r,c,t,1', "T,5,d")
    assert [got[i].reason for i in range(6)] == [None, None, None, "bad_integer", "unclosed_quote", "field_count"]
    assert (got[0].title, got[0].rank, got[0].streams) == (None, "1", "5")
    assert got[2].title == title.replace('""', '"')


def test_lines_below_a_bad_header_are_quarantined(spark):
    assert parsed(spark, "T,1,d,A,u,r,c,t,1", header=HEADER.replace("rank", "place"))[0].reason == "bad_header"


def test_export_files(spark, scratch_dir):
    shuffled = "rank,title,date,artist,url,region,chart,trend,streams"
    files = [(1, f'﻿{HEADER}\r\n"a\r\n\r\nb",+1,d,"x ""y""",u\\,r,c,t,9\r\n\r\n NA,NA,none,"null",u,r,c,t'),
             (2, f"{shuffled}\n7,T,d,A,u,r,c,t,1.5\n"), (3, f'{HEADER}\n"open,1'), (4, f"{HEADER}\n1,2,3,4,5,6,7,8,9,10"), (5, HEADER)]
    export_files.write_files(spark.createDataFrame(files, "export_id long, content string"), f"{scratch_dir}/files")
    rows = export_files.read_files(spark, f"{scratch_dir}/files").cache()
    got = [tuple(r) for r in export_files.typed(rows, "export_id", "pos").orderBy("export_id", "pos").collect()]
    assert got == [(1, 0, "a\r\n\r\nb", 1, "d", 'x "y"', "u\\", "r", "c", "t", 9),
                   (1, 1, " NA", None, "none", None, "u", "r", "c", "t", None),
                   (2, 0, "T", 7, "d", "A", "u", "r", "c", "t", None)]
    assert {r.export_id: r.rejected for r in rows.where("rejected is not null").collect()} == {
        3: "unclosed_quote", 4: "too_many_fields"}
    assert {r.name: r.type for r in export_files.column_types(rows).collect()}["streams"] == "double"


@pytest.fixture()
def zone(spark):
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_chart_day_table_chooses_among_rows_that_fit(spark, sf001):
    dated = charts.chart_day_table(spark, sf001).count()
    other = charts.with_day(charts._clean(spark, sf001).where("chart = 'top' and region is not null"))
    region, day = other.groupBy("region").agg(F.min("day")).orderBy("region").first()
    assert dated and charts.chart_day_table(spark, sf001, region=region).count()
    assert charts.chart_day_table(spark, sf001, day=day).count()
