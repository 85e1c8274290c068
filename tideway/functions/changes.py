"""Column expressions for change records: row ids, sequence keys, values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions.json import col_of

# Digits of the base-64 alphabet used by Oracle row ids, value 0 to 63 in order.
ROW_ID_ALPHABET = "+/0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROW_ID_LENGTH = 18


def row_id_to_long(row_id: Column | str) -> Column:
    """Oracle text row id → 64-bit number, or -1 when null or malformed.

    The last ten of the eighteen characters are read as little-endian base 64
    (the first of the ten is the least significant digit).  Bits are combined
    with shifts so that no precision is lost.
    """
    rid = col_of(row_id)
    tail = F.substring(rid, ROW_ID_LENGTH - 9, 10)
    digits = F.aggregate(
        F.sequence(F.lit(0), F.lit(9)),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc.bitwiseOR(
            F.call_function(
                "shiftleft",
                (F.call_function("instr", F.lit(ROW_ID_ALPHABET), tail.substr(i + 1, F.lit(1))) - 1).cast("bigint"),
                i * 6,
            )
        ),
    )
    valid = rid.isNotNull() & rid.rlike("^[+/0-9a-zA-Z]{18}$")
    return F.when(valid, digits).otherwise(F.lit(-1).cast("bigint"))


def descending_text(text: Column | str) -> Column:
    """A key whose ascending order is the descending order of ``text``.

    UTF-8 bytes (code point order) are written as hex, every nibble is
    complemented and a terminator above every hex digit is appended, so a
    prefix sorts after its extensions.  Lets ``max_by`` pick the smallest
    text as a tie-break inside one partial aggregation.
    """
    hexed = F.hex(F.encode(col_of(text), "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def epoch_seconds(ts: Column | str) -> Column:
    """Timestamp cut to whole epoch seconds (rounded down)."""
    return F.unix_seconds(col_of(ts))


def seconds_timestamp(ts: Column | str) -> Column:
    """Timestamp cut to whole seconds, kept as a timestamp."""
    return F.timestamp_seconds(F.unix_seconds(col_of(ts)))


def decimal_9(text: Column | str) -> Column:
    """Decimal text rounded half-up to scale 9 as ``DECIMAL(38,9)``; NULL if unparsable."""
    return col_of(text).try_cast("decimal(38,9)")


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text (``T`` or space, optional zone; no zone means the session
    zone, UTC in tideway jobs) to a timestamp; NULL when unparsable."""
    return col_of(text).try_cast("timestamp")


def event_seconds(value: Column | str) -> Column:
    """Epoch milliseconds or ISO text (space or ``T``) to epoch seconds; 0 when unparsable."""
    v = col_of(value).cast("string")
    as_ms = F.when(v.rlike("^-?[0-9]+$"), F.floor(v.try_cast("bigint") / 1000))
    as_ts = F.unix_seconds(v.try_cast("timestamp"))
    return F.coalesce(as_ms, as_ts, F.lit(0)).cast("bigint")
