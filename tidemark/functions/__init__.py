"""Column functions: hashing, text, dates and times, repeatable draws."""

from tidemark.functions.columns import (
    batch_clock,
    cast_value,
    null_default,
    assemble_timestamp,
    attribute_hash,
    clock_text,
    concat_text,
    date_parts,
    date_to_timestamp,
    hash_pii,
    minute_tick,
    seeded_hash_bucket,
    shift_time,
    time_text,
    to_text,
    ts_literal,
    uniform_int,
    yyyymmdd,
)

__all__ = [
    "batch_clock",
    "cast_value",
    "null_default",
    "assemble_timestamp",
    "attribute_hash",
    "clock_text",
    "concat_text",
    "date_parts",
    "date_to_timestamp",
    "hash_pii",
    "minute_tick",
    "seeded_hash_bucket",
    "shift_time",
    "time_text",
    "to_text",
    "uniform_int",
    "yyyymmdd",
    "ts_literal",
]
