"""Schema-on-read access to the event parameter array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLOT_FIELDS = {"string": "string_value", "int": "int_value", "double": "double_value"}


def param_keys(params: Column) -> Column:
    """The keys of a parameter array, in array order (a plain field
    projection, so it stays inside generated code)."""
    return params["key"]


def param_value(params: Column, keys: Column, key: str, slot: str, strict: bool = False) -> Column:
    """Value of the first entry with this exact key, read from one typed slot.

    A missing key, an empty or NULL array and an empty slot all give NULL. Only
    the first entry counts when a key repeats; with strict, a repeated key
    fails the job instead. array_position is 1-based and 0 when absent, so
    get(..., -1) yields NULL without raising.
    """
    position = F.array_position(keys, F.lit(key))
    value = F.get(params, position - 1)["value"][_SLOT_FIELDS[slot]]
    if not strict:
        return value
    repeats = F.size(F.filter(keys, lambda k: k == F.lit(key))) > 1
    return F.when(repeats, F.raise_error(F.lit(f"parameter {key} occurs more than once"))).otherwise(value)
