import os

import pytest
from pyspark.sql.types import ArrayType, StructType

from tideway.sinks import datasets

ITEM = StructType().add("sku", "string").add("qty", "long")
SCHEMA = StructType().add("id", "long", nullable=False).add("name", "string").add("size", "double").add("items", ArrayType(ITEM))
FILES = {"a/2026/09/one's +%20.json": '{"id": 1, "name": "x", "ID": 9, "items": [{"sku": "s", "qty": 2, "other": 0}, {"Sku": "t"}]}\n\n{"id": 1, "name": "x", "size": 3}\n',
         "a/b=1/two{1}.json": '{"id": 2, "name": null, "items": []}\n', "empty.json": "", "notes.txt": "left alone"}


def lay(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)


def found(folder):
    return sorted(os.path.relpath(os.path.join(top, f), folder) for top, _, names in os.walk(folder) for f in names if not f.startswith("."))


def listed(files):
    return sorted(r.name for r in files.collect())


def test_every_file_keeps_its_place_and_its_records(spark, scratch):
    lay(f"{scratch}/in", FILES)
    names = datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA, codec="zstd")
    assert listed(names) == found(f"{scratch}/out") == ["a/2026/09/one's +%20.parquet", "a/b=1/two{1}.parquet", "empty.parquet"]
    rows = sorted(map(tuple, datasets.read_converted(names, f"{scratch}/out", SCHEMA).collect()), key=str)
    assert rows == [("a/2026/09/one's +%20.parquet", 1, "x", 3.0, None), ("a/2026/09/one's +%20.parquet", 1, "x", None, [("s", 2), (None, None)]),
                    ("a/b=1/two{1}.parquet", 2, None, None, [])]


def test_modes(spark, scratch):
    lay(f"{scratch}/in", {"x/1.json": '{"id": 1}', "x/2.json": '{"id": 2}'})
    lay(f"{scratch}/out", {"x/1.parquet": "not a real file; made up for the test"})
    with pytest.raises(FileExistsError, match="x/1.parquet"):
        datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA, mode="fail")
    assert found(f"{scratch}/out") == ["x/1.parquet"]
    lay(f"{scratch}/in", {"x/1.json": "its output exists, so this is not read"})
    assert datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA).select("name").collect() == [("x/2.parquet",)]
    assert datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA).collect() == []
    lay(f"{scratch}/in", {"x/1.json": '{"id": 3}'})
    names = datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA, mode="overwrite")
    assert sorted(r.id for r in datasets.read_converted(names, f"{scratch}/out", SCHEMA).collect()) == [2, 3]


@pytest.mark.parametrize("line", ['{"id": null}', "{}", '{"id": 1, "items": {"sku": "a"}}', '{"id": 1, "name": ["x"]}', '{"id": 1.5}', '{"id": "1"}', '{"id": 1, "size": "big"}',
                                  '{"id": 1, "items": [{"qty": [1]}]}', '{"id": 1} {"id": 2}', '{"id": 1', "[1]", "7"])
def test_records_of_another_shape_fail_and_leave_no_file(spark, scratch, line):
    lay(f"{scratch}/in", {"1.json": line})
    with pytest.raises(Exception):
        datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", SCHEMA)
    assert not os.path.exists(f"{scratch}/out") or found(f"{scratch}/out") == []


@pytest.mark.parametrize("source", ["csv", "avro", "parquet"])
def test_other_sources(spark, scratch, source):
    schema = StructType().add("id", "long").add("name", "string")
    rows = spark.createDataFrame([(1, "a, b"), (2, "é")], schema).coalesce(1)
    rows.write.format(datasets.AVRO if source == "avro" else source).option("header", "true").save(f"{scratch}/in/d=1")
    names = datasets.convert_dataset(spark, f"{scratch}/in", f"{scratch}/out", schema, source=source)
    assert len(listed(names)) == 1 and listed(names)[0].startswith("d=1/")
    assert sorted(datasets.read_converted(names, f"{scratch}/out", schema).drop("output_path").collect()) == sorted(rows.collect())
