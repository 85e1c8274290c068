"""Spark types and readers for protobuf messages that a serialised descriptor set describes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import types as T

#: Messages within messages that a table column may hold.
NESTING = 15


def _message(descriptors: bytes, name: str) -> Any:
    # Only jobs that read protobuf need the package.
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    for file in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
        pool.Add(file) if hasattr(pool, "Add") else pool.AddSerializedFile(file.SerializeToString())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(name))


def _name(field: Any, keep_names: bool) -> str:
    return field.name if keep_names else field.json_name or field.name


def _repeated(field: Any) -> bool:
    return field.is_repeated if hasattr(field, "is_repeated") else field.label == field.LABEL_REPEATED


def _is_map(field: Any) -> bool:
    return field.message_type is not None and field.message_type.GetOptions().map_entry


def _struct(descriptor: Any, keep_names: bool, level: int) -> T.StructType:
    if level > NESTING:
        raise ValueError(f"{descriptor.full_name} is nested too deep for a column; does it contain itself?")
    return T.StructType([T.StructField(_name(f, keep_names), _type(f, keep_names, level)) for f in descriptor.fields])


def _type(field: Any, keep_names: bool, level: int) -> T.DataType:
    if _is_map(field):
        key, value = (field.message_type.fields_by_name[n] for n in ("key", "value"))
        return T.MapType(_type(key, keep_names, level), _type(value, keep_names, level))
    plain = {field.CPPTYPE_INT32: T.LongType(), field.CPPTYPE_INT64: T.LongType(), field.CPPTYPE_UINT32: T.LongType(),
             field.CPPTYPE_UINT64: T.DecimalType(20, 0), field.CPPTYPE_DOUBLE: T.DoubleType(), field.CPPTYPE_FLOAT: T.DoubleType(),
             field.CPPTYPE_BOOL: T.BooleanType(), field.CPPTYPE_ENUM: T.StringType(), field.CPPTYPE_STRING: T.StringType()}
    of = _struct(field.message_type, keep_names, level + 1) if field.message_type else plain[field.cpp_type]
    of = T.BinaryType() if field.type == field.TYPE_BYTES else of
    return T.ArrayType(of) if _repeated(field) else of


def message_type(descriptors: bytes, name: str, keep_names: bool = False) -> T.StructType:
    """The columns of a message: camel case unless ``keep_names``; whole numbers have 64 bits, enums are text."""
    return _struct(_message(descriptors, name).DESCRIPTOR, keep_names, 1)


def _reader(descriptor: Any, keep_names: bool) -> Callable[[Any], dict]:
    fields = [(f.name, _name(f, keep_names), _value(f, keep_names), _repeated(f), _is_map(f)) for f in descriptor.fields]

    def record(message: Any) -> dict:
        set_fields = {f.name for f, _ in message.ListFields()}
        out = {}
        for name, column, value, repeated, is_map in fields:
            if is_map:
                out[column] = [(k, value(v)) for k, v in getattr(message, name).items()]
            elif repeated:
                out[column] = [value(v) for v in getattr(message, name)]
            else:
                out[column] = value(getattr(message, name)) if name in set_fields else None
        return out

    return record


def _value(field: Any, keep_names: bool) -> Callable[[Any], Any]:
    if _is_map(field):
        return _value(field.message_type.fields_by_name["value"], keep_names)
    if field.message_type:
        built: list = []  # made at the first use, as a message may name itself

        def nested(message: Any) -> dict:
            if not built:
                built.append(_reader(field.message_type, keep_names))
            return built[0](message)

        return nested
    if field.enum_type:
        symbols = {v.number: v.name for v in field.enum_type.values}
        return lambda number: symbols.get(number, str(number))
    return lambda value: value


def message_reader(descriptors: bytes, name: str, keep_names: bool = False) -> Callable[[bytes], dict]:
    """A function from the bytes of one message to its record.

    A single field with its default value is not in the message and comes
    back as null; fields that the descriptor lacks are passed over.
    """
    kind = _message(descriptors, name)
    read = _reader(kind.DESCRIPTOR, keep_names)
    return lambda data: read(kind.FromString(data))
