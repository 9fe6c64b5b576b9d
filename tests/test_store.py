"""The Parquet store: committed versions only, replaceable batches, upserts."""

import os

from alertlake.sources.store import AppendTable, PartedTable, SnapshotTable, upsert_by_id

DDL = "id string, v int"


def test_uncommitted_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "t")
    table = SnapshotTable(spark, root, DDL)
    assert table.read() is None
    v1 = table.commit(spark.createDataFrame([("a", 1)], DDL))
    # A half-written version: data without the commit marker.
    (tmp_path / "t" / "v=2").mkdir()
    (tmp_path / "t" / "v=2" / "part-0.parquet").write_bytes(b"not parquet")
    assert table.versions() == [v1]
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_batches_replace_on_rewrite(spark, tmp_path):
    base = spark.createDataFrame([("a", 1)], DDL)
    table = AppendTable(spark, str(tmp_path / "t"), DDL, base=base)
    table.append(spark.createDataFrame([("b", 2)], DDL), "0001")
    table.append(spark.createDataFrame([("b", 2), ("c", 3)], DDL), "0001")
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(tuple(r) for r in table.read(exclude_batch="0001").collect()) == [("a", 1)]


def test_upsert_rows_and_columns(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], DDL)
    updates = spark.createDataFrame([("b", 20), ("c", 30)], DDL)
    assert sorted(tuple(r) for r in upsert_by_id(current, updates).collect()) == [("a", 1), ("b", 20), ("c", 30)]
    only_existing = upsert_by_id(current, updates, columns=["v"])
    assert sorted(tuple(r) for r in only_existing.collect()) == [("a", 1), ("b", 20)]


DAY = 86400


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_upsert_writes_only_the_days_it_changes(spark, tmp_path):
    # made-up alert ids of three days, and two keys that name no day
    table = PartedTable(spark, str(tmp_path / "t"), DDL)
    assert table.read() is None
    first = [(f"{day * DAY + i}.{i}", i) for day in (20000, 20001, 20002) for i in range(5)] + [("no day", 1), (None, 2)]
    table.replace(spark.createDataFrame(first, DDL))
    assert len(table.parts()) == 5
    before, held = _files(tmp_path / "t" / "rows"), table.parts()
    changes = [(f"{20001 * DAY + 3}.3", 30), (f"{20001 * DAY + 9}.9", 90)]
    table.upsert(spark.createDataFrame(changes, DDL))
    after = table.parts()
    assert [p for p in held if held[p] != after[p]] == ["2024-10-05"] and held.keys() == after.keys()
    new = {f: t for f, t in _files(tmp_path / "t" / "rows").items() if before.get(f) != t}
    assert new and all("write=2" in f for f in new) and {f.split("part=")[1][:10] for f in new if "part=" in f} == {"2024-10-05"}
    want = dict(first) | dict(changes)
    assert {r.id: r.v for r in table.read().collect()} == want and table.read().count() == len(want)

    reader = table.read()
    table.upsert(spark.createDataFrame([("no day", 7), ("new", 8)], DDL), columns=["v"])
    assert {r.id: r.v for r in table.read().collect()} == want | {"no day": 7}
    assert {r.id: r.v for r in reader.collect()} == want  # who began to read before sees the old version


def test_upsert_can_keep_what_came_first(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), DDL)
    for rows in ([("a", 5), ("b", 1)], [("a", 3), ("a", 4), ("b", 2)], []):
        table.upsert(spark.createDataFrame(rows, DDL), first_by=["v"])
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 1)]


def test_uncommitted_write_is_invisible(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), DDL)
    table.replace(spark.createDataFrame([("a", 1)], DDL))
    # A write that was cut off before its manifest.
    spark.createDataFrame([("a", 9)], DDL).write.parquet(str(tmp_path / "t/rows/write=2/part=other-1"))
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    table.upsert(spark.createDataFrame([("a", 2)], DDL))
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]
