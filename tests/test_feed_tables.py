"""Typed tables that grow with their JSON feeds."""

import os

import pytest

from relayline.operators.feed_tables import FeedTables


def columns(store_or_frame):
    frame = store_or_frame.columns() if isinstance(store_or_frame, FeedTables) else store_or_frame
    return {(r.subscription, r.field): (r.type, r.filled) for r in frame.collect()}


def loaded(spark, root, *batches):
    store = FeedTables(spark, root)
    for batch in batches:
        store.load(spark.createDataFrame(batch, "row_id long, subscription string, data binary"))
    return store


def test_columns_widen_and_earlier_rows_stay(spark, work):
    first = [(1, "s", b'{"n": 1, "N": "x", "later": null, "a.b`c": true}'), (1, "s", b'{"n": 1, "N": "x", "later": null, "a.b`c": true}'), (2, "s", b"[]"), (3, "s-t", b"{}")]
    second = [(4, "s", b'{"n": 2.50, "later": 7}'), (5, "s", None), (1, "s", first[0][2])]
    third = [(6, "s", b'{"n": {"deep": [1]}, "": "no name", "row_id": 3}')]
    store = loaded(spark, work, first)
    assert store.table("s").schema.simpleString() == "struct<N:string,a.b`c:boolean,later:string,n:bigint>"
    store = loaded(spark, work, second, [])
    assert sorted((r.id, r.n, r.N, r.later) for r in store.table("s", key="id").collect()) == [(1, 1.0, "x", None), (4, 2.5, None, 7)]
    store = loaded(spark, work, third)
    rows = {r[0]: r.asDict() for r in store.table("s", key="id").collect()}
    assert {k: r["n"] for k, r in rows.items()} == {1: "1", 4: "2.50", 6: '{"deep": [1]}'}
    assert rows[1]["a.b`c"] is True and rows[6][""] == "no name" and rows[6]["row_id"] == 3 and rows[4]["later"] == 7
    assert store.table("s-t", key="id").collect() == [(3,)] and store.table("s-t").columns == []
    assert {(r.row_id, r.data and bytes(r.data)) for r in store.quarantined().collect()} == {(2, b"[]"), (5, None)}


def test_loads_in_any_split_give_the_same_tables(spark, work):
    texts = ['{"a": 1}', '{"a": null, "b": false}', '{"a": 2.0}', '{"b": true}', '{"b": 0}', "x"]
    rows = [(k, "s", text.encode()) for k, text in enumerate(texts)]
    whole = loaded(spark, f"{work}/whole", rows)
    single = loaded(spark, f"{work}/single", *([row] for row in reversed(rows)))
    assert columns(whole) == columns(single) == {("s", "a"): ("double", 2), ("s", "b"): ("string", 3)}
    assert whole.table("s").schema == single.table("s").schema
    assert sorted(whole.table("s", "id").collect()) == sorted(single.table("s", "id").collect())


def test_a_load_beside_another_one_has_no_effect(spark, work):
    store = loaded(spark, work, [(1, "s", b'{"a": 1}')])

    class Overtaken(FeedTables):
        def _filled(self, folders, feeds):
            if store.version() == 1:
                store.load(spark.createDataFrame([(2, "s", b'{"a": 2}')], "row_id long, subscription string, data binary"))
            return super()._filled(folders, feeds)

    with pytest.raises(RuntimeError, match="Another load"):
        Overtaken(spark, work).load(spark.createDataFrame([(3, "s", b'{"a": 3}')], "row_id long, subscription string, data binary"))
    assert sorted(r.a for r in store.table("s").collect()) == [1, 2]
