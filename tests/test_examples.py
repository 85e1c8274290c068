import datetime as dt
import glob
import struct
from decimal import Decimal

import pytest

from tideway.functions import protobuf
from tideway.plans.stores import table_to_training_examples
from tideway.sinks import examples


def plain_checksum(data):
    """Masked CRC-32C, bit by bit."""
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def records(path):
    """Messages of a record file; every length and checksum is tested."""
    with open(path, "rb") as f:
        while head := f.read(12):
            size, check = struct.unpack("<QI", head)
            assert check == plain_checksum(head[:8])
            data = f.read(size)
            assert struct.unpack("<I", f.read(4))[0] == plain_checksum(data)
            yield data


@pytest.fixture(scope="module")
def read_example():
    """A reader made from the description of the format, by the protobuf package."""
    pb = pytest.importorskip("google.protobuf.descriptor_pb2")
    field = pb.FieldDescriptorProto
    file = pb.FileDescriptorProto(name="example.proto", package="e", syntax="proto3")
    for name, kind in (("BytesList", field.TYPE_BYTES), ("FloatList", field.TYPE_FLOAT), ("Int64List", field.TYPE_INT64)):
        file.message_type.add(name=name).field.add(name="value", number=1, type=kind, label=field.LABEL_REPEATED)
    feature = file.message_type.add(name="Feature")
    for number, name in enumerate(("BytesList", "FloatList", "Int64List"), 1):
        feature.field.add(name=name, number=number, type=field.TYPE_MESSAGE, type_name=f".e.{name}", label=field.LABEL_OPTIONAL)
    features = file.message_type.add(name="Features")
    entry = features.nested_type.add(name="FeatureEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=field.TYPE_STRING, label=field.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=field.TYPE_MESSAGE, type_name=".e.Feature", label=field.LABEL_OPTIONAL)
    features.field.add(name="feature", number=1, type=field.TYPE_MESSAGE, type_name=".e.Features.FeatureEntry", label=field.LABEL_REPEATED)
    file.message_type.add(name="Example").field.add(name="features", number=1, type=field.TYPE_MESSAGE, type_name=".e.Features", label=field.LABEL_OPTIONAL)
    read = protobuf.message_reader(pb.FileDescriptorSet(file=[file]).SerializeToString(), "e.Example", keep_names=True)

    def values(data):
        return {name: next((kind, held["value"]) for kind, held in feature.items() if held is not None) for name, feature in read(data)["features"]["feature"]}

    return values


def test_checksums_of_messages_of_any_length():
    messages = [b"", b"123456789", b"\0" * 40, bytes(range(256)) * 3, b"x"]
    assert examples.checksums(messages).tolist() == [plain_checksum(m) for m in messages]
    assert examples.checksums([]).tolist() == []


def test_values_of_all_kinds_read_back(spark, scratch, read_example):
    schema = "part string, n int, b boolean, t timestamp, x double, s string, d date, c decimal(9,2), r binary, l array<string>, `odd.name` long"
    rows = [("train", -5, True, dt.datetime(2026, 9, 1), 0.5, "é", dt.date(2026, 9, 1), Decimal("-1.50"), b"\xff", ["a", None, ""], 1 << 62), ("val", *[None] * 10)]
    made = examples.write_examples(spark.createDataFrame(rows, schema).coalesce(1), "part", scratch)
    assert sorted((r.path.split("/")[0], r.records) for r in made.collect()) == [("train", 1), ("val", 1)]
    (full,), (empty,) = (list(records(path)) for part in ("train", "val") for path in glob.glob(f"{scratch}/{part}/*"))
    micros = int(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc).timestamp()) * 10 ** 6
    assert read_example(full) == {
        "n": ("Int64List", [-5]), "b": ("Int64List", [1]), "t": ("Int64List", [micros]), "x": ("FloatList", [0.5]), "s": ("BytesList", ["é".encode()]),
        "d": ("BytesList", [b"2026-09-01"]), "c": ("BytesList", [b"-1.50"]), "r": ("BytesList", [b"\xff"]), "l": ("BytesList", [b"a", b""]), "odd.name": ("Int64List", [1 << 62])}
    assert empty == examples.encode_example({})
    with pytest.raises(TypeError, match="m"):
        examples.write_examples(spark.createDataFrame([], "part string, m map<string,int>"), "part", scratch)


def test_every_account_is_in_the_folder_of_its_part(spark, sf001, scratch, read_example):
    told = {(r.split, r.account_id): (r.int_features, r.bytes_features) for r in table_to_training_examples(spark, sf001, out_dir=scratch).collect()}
    found = {}
    for path in glob.glob(f"{scratch}/*/*.tfrecord"):
        for data in records(path):
            values = read_example(data)
            found[path.split("/")[-2], values["account_id"][1][0]] = tuple(sorted(n for n, (k, _) in values.items() if k == kind) for kind in ("Int64List", "BytesList"))
    assert found == {key: tuple(map(list, names)) for key, names in told.items()}
