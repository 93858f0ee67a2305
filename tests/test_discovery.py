"""Fields found in JSON text, clicks between pages, and contradicting samples."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from sqlcheck import assert_matches_sql

from tabula.operators.jsontext import field_types, parse_objects, spread_fields
from tabula.operators.links import click_distance, links_of
from tabula.plans import cells, events

# Made-up texts: valid and broken JSON, values with something after them, names that clash or need escapes.
TEXTS = [
    '{"a": 1, "b": "x"}', '{"a": 1.5}', '{"A b": null, "c":{"d":1},"e":[1]}', "", " ", '{"a":1}}', '{"a":1}]', '{"a":1} x', "1,2",
    "1],[2", '1,"y":2', "null", "3", '"s"', "{}", None, "{a:1}", "{'a':1}", '{"a":01}', '{"\\u0061":true}', '{"a":NaN}', ' {"b":"y"} ',
    "[1,2]", "1//c", '{"row":7}', "[]", '{"a":1}\n', '{"x.y\'\\"z":1, "A_b": 2}', '{"a":1', "{'a':1, }",
    '{"b":"]"}', '{"b":"]"} ]', '{"b":"]"},1', '{"e":[{}]}', '{"e":[{}]}]x', '{"e":[]},"y":{}', '{"a":1},{"a":2}', '{"a":1},"y":2', "1]x", "1}x", "[1]]", '"]"',
]
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _plain(text):
    if text is None:
        return [(None, "missing")]
    try:
        value = json.loads(text, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return [(None, "broken")]
    if not isinstance(value, dict):
        return [(None, "not_object")]
    return [(name, KINDS[type(v)]) for name, v in value.items()] or [(None, "empty")]


def test_fields_are_found_as_a_json_reader_finds_them(spark):
    parsed = parse_objects(spark.createDataFrame(list(enumerate(TEXTS)), "row int, props string"), "props")
    found = {(r.field, r.type): r.n for r in field_types(parsed).collect()}
    assert found == Counter(pair for text in TEXTS for pair in _plain(text))


def test_fields_become_columns_and_odd_texts_stay(spark, scratch):
    table = spread_fields(parse_objects(spark.createDataFrame(list(enumerate(TEXTS)), "row int, props string"), "props"), "props")
    table.write.parquet(f"{scratch}/events")
    table = spark.read.parquet(f"{scratch}/events")
    column = {f.metadata["comment"]: f for f in table.schema if "comment" in f.metadata}
    assert set(column) == {name for text in TEXTS for name, _ in _plain(text) if name}
    assert column["row"].dataType.simpleString() == "bigint" and column["b"].dataType.simpleString() == "string"
    for r in table.collect():
        odd = _plain(TEXTS[r.row])[0][0] is None
        assert r.props == (TEXTS[r.row] if odd else None)
        values = {} if odd else json.loads(TEXTS[r.row])
        for name, field in column.items():
            typed = field.dataType.simpleString() == "bigint" or name == "b"
            assert r[field.name] == (values.get(name) if typed else json.dumps(values[name]).replace(" ", "") if name in values else None)


def test_repeated_texts_count_each_time(spark):
    parsed = parse_objects(spark.createDataFrame([(text,) for text in TEXTS * 3], "props string"), "props")
    found = {(r.field, r.type): r.n for r in field_types(parsed).collect()}
    assert found == Counter(pair for text in TEXTS * 3 for pair in _plain(text))


def test_no_events_have_no_fields(spark, scratch):
    spark.createDataFrame([], "event_id bigint, props string").write.parquet(f"{scratch}/events.parquet")
    assert events.event_props_fields(spark, scratch).collect() == []


def test_every_event_is_counted(spark, odd):
    rows = spark.read.parquet(f"{odd}/events.parquet").select("props").collect()
    found = {(r.field, r.type): r.n for r in events.event_props_fields(spark, odd).collect()}
    assert found == Counter(pair for r in rows for pair in _plain(r.props))


@pytest.mark.parametrize(
    "html, links",
    [
        ('<A HREF="b">x</A><a href=c?q=1#f>', ["http://h/d/b", "http://h/d/c?q=1"]),
        ("<a title='>' href=' /x&amp;y '>", ["http://h/x&y"]),
        ('<!-- <a href="no"> --><script>"<a href=no>"</script><style><a href=no></style><a>', []),
        ('<a href="//o/p"><a href=""><a href="#top"><a href="b"><a href="./b"><abbr href="no">', ["http://o/p", "http://h/d/a", "http://h/d/b"]),
        ('<a href="http://[x"><a href="../u" href="no">', ["http://h/u"]),
        (None, []),
    ],
)
def test_links_are_read_as_a_browser_reads_them(html, links):
    assert links_of("http://h/d/a", html) == links


def test_clicks_match_a_breadth_first_search(spark):
    """Made-up pages in a circle with a shortcut, two pages of one address, one without address, one out of reach."""
    page = lambda *targets: "".join(f'<a href="/{t}">' for t in targets)
    rows = [(i, f"http://h/{i}#top", page((i + 1) % 20, i)) for i in range(20)]
    rows[3] = (3, "http://h/3", page(10, 4))
    rows += [(20, "http://h/5", page("far")), (21, None, page(1)), (22, "http://h/far", None), (23, "http://h/alone", page(1)), (24, "http://h/0", page("alone?"))]
    found = click_distance(spark.createDataFrame(rows, "k bigint, url string, html string").repartition(3), "k")
    clicks = {i: i if i < 10 else i - 6 for i in range(20)} | {20: 5, 21: None, 22: 6, 23: None, 24: 1}
    assert dict(map(tuple, found.collect())) == clicks
    assert click_distance(spark.createDataFrame([], "k bigint, url string, html string"), "k").count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_contradicting_samples_agree_with_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(cells.cell_sample_conflicts(spark, data_dir), cells.CELL_SAMPLE_CONFLICTS_SQL, data_dir)
