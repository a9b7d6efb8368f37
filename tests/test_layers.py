"""Tables that take batches as layers: what readers find after adds, stops and merges of files."""

import os

import pytest

from marketlens.operators.dedup import split_by_hash
from marketlens.sources import layers as L

SCHEMA = "id string, value int, line_no bigint"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([("a", 1, 10), ("b", 2, 20), ("c", 3, None), (None, 4, 30)], SCHEMA).write.parquet(path)
    return path


def rows(spark, path, key="id", until=None):
    return sorted((tuple(r) for r in L.read_layers(spark, path, key, until).collect()), key=str)


def add(spark, path, *batch):
    return L.add_layer(spark.createDataFrame(batch, SCHEMA), path)


def test_smallest_line_wins_and_stored_rows_win_among_equals(spark, table):
    add(spark, table, ("a", 5, 9), ("b", 6, 20), ("c", 7, 99), (None, 8, 31), ("d", 9, 5))
    want = [("a", 5, 9), ("b", 2, 20), ("c", 7, 99), ("d", 9, 5), (None, 4, 30)]
    assert rows(spark, table) == want
    add(spark, table, ("d", 0, 5), ("a", 0, 10), ("b", 1, None))
    assert rows(spark, table) == want
    add(spark, table, ("d", 1, 4))
    assert ("d", 1, 4) in rows(spark, table)
    assert rows(spark, table, until=1) == want


def test_a_table_without_a_key_keeps_every_different_row_once(spark, table):
    add(spark, table, ("a", 1, 10), ("c", 3, None), ("a", 1, 11), ("a", 1, 11))
    assert rows(spark, table, key=None) == sorted([("a", 1, 10), ("a", 1, 11), ("b", 2, 20), ("c", 3, None), (None, 4, 30)], key=str)


def test_a_stopped_write_is_ignored(spark, table):
    before = rows(spark, table)
    number = add(spark, table, ("a", 5, 1))
    os.remove(f"{table}/_changes/layer={number}/_SUCCESS")
    assert rows(spark, table) == before
    assert add(spark, table, ("b", 5, 1)) == number + 1
    assert ("b", 5, 1) in rows(spark, table) and ("a", 1, 10) in rows(spark, table)


@pytest.mark.parametrize("key", ["id", None])
@pytest.mark.parametrize("changes_only", [True, False])
def test_merging_files_changes_no_row(spark, table, key, changes_only):
    for line in range(5):
        add(spark, table, ("a", line, 12 - line), (f"n{line % 2}", line, line), ("b", 2, 20))
    before, parts = rows(spark, table, key), L.layers(spark, table)
    L.merge_files(spark, table, key, changes_only)
    assert len(L.layers(spark, table)) == (2 if changes_only else 1)
    assert L.stored_size(spark, L.layers(spark, table))[0] <= L.stored_size(spark, parts)[0]
    assert rows(spark, table, key) == before
    add(spark, table, ("a", 0, 0))
    assert ("a", 0, 0) in rows(spark, table, key)


def test_many_layers_are_merged_on_the_way(spark, table, monkeypatch):
    monkeypatch.setattr(L, "MOST_LAYERS", 3)
    for line in range(8):
        add(spark, table, (f"n{line}", line, line))
        L.tidy(spark, table, "id")
        assert len(L.layers(spark, table)) <= 4
    assert len(rows(spark, table)) == 12


def test_a_table_can_begin_with_a_batch(spark, tmp_path):
    path = str(tmp_path / "new")
    with pytest.raises(FileNotFoundError):
        L.read_layers(spark, path, "id")
    add(spark, path, ("a", 1, 2), ("b", 1, 2))
    add(spark, path, ("a", 2, 1))
    assert rows(spark, path) == [("a", 2, 1), ("b", 1, 2)]
    spark.createDataFrame([("z", 1, 1)], SCHEMA).write.mode("overwrite").parquet(path)
    assert rows(spark, path) == [("z", 1, 1)]  # a full load replaces everything


@pytest.mark.parametrize("key", ["id", None])
def test_few_and_many_changes_read_alike(spark, table, key, monkeypatch):
    add(spark, table, ("a", 5, 9), ("b", 2, 20), ("c", 7, 99), (None, 8, 31), ("d", 9, 5))
    few = rows(spark, table, key)
    monkeypatch.setattr(L, "SENT_WHOLE", 0)
    assert rows(spark, table, key) == few
    monkeypatch.setattr(L, "MOST_SENT", 0)
    assert rows(spark, table, key) == few


def test_hashes_of_large_changes_pick_the_loaded_rows_to_move(spark, table, monkeypatch):
    add(spark, table, ("a", 5, 9))
    asked = []
    monkeypatch.setattr(L, "SENT_WHOLE", 0)
    monkeypatch.setattr(L, "split_by_hash", lambda *a: asked.append(a[1]) or split_by_hash(*a))
    assert ("a", 5, 9) in rows(spark, table) and asked == [["id"]]
