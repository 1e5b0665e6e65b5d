"""Export dates and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_export_date(value: Column) -> Column:
    """A YYYYMMDD export date as a DATE; an invalid date fails the job, also
    when the session runs with ANSI mode off."""
    parsed = F.try_to_date(value, "yyyyMMdd")
    invalid = F.raise_error(F.concat(F.lit("invalid export date: "), value))
    return F.coalesce(parsed, F.when(value.isNotNull(), invalid).cast("date"))


def epoch_seconds(micros: Column) -> Column:
    """Epoch microseconds floored to whole seconds (toward negative infinity)."""
    return F.unix_seconds(F.timestamp_micros(micros))
