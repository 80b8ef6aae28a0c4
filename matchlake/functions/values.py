"""Decode loosely typed document values into typed columns.

All helpers are built-in Spark expressions (no Python UDF), so they stay in
whole-stage code generation. ANSI mode is assumed: every cast here is a
``try_cast`` or is guarded by a pattern, so one bad value yields null instead
of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: Column | str) -> Column:
    """A JSON integer or digit text as BIGINT; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """A JSON integer or digit text as INT; anything else (or overflow) is null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """A JSON number or numeric text as DOUBLE; other text (``NaN`` and ``58d`` included) is null."""
    c = _col(c)
    return F.when(c.cast("string").rlike(_NUMBER_TEXT), c.try_cast("double"))


def to_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (``2024-08-18T19:30:00.000Z``) as a timestamp; null when unparsable."""
    return _col(c).try_cast("timestamp")


def object_field(c: Column | str, field: str) -> Column:
    """``field`` of a value kept as raw JSON text when that value is an object."""
    c = _col(c)
    return F.when(F.ltrim(c).startswith("{"), F.get_json_object(c, f"$.{field}"))


def text_or_object_field(c: Column | str, field: str) -> Column:
    """A value that is either text or an object carrying the text in ``field``.

    The document schema reads such values as strings, so an object arrives as
    its JSON text. Spark cannot tell a JSON string that happens to start with
    ``{`` from an object here; such names do not occur in practice.
    """
    c = _col(c)
    return F.when(F.ltrim(c).startswith("{"), F.get_json_object(c, f"$.{field}")).otherwise(c)


def number_or_object_int(c: Column | str, field: str) -> Column:
    """An integer given directly or as ``{field: n}`` (attendance)."""
    c = _col(c)
    return F.when(F.ltrim(c).startswith("{"), to_int(F.get_json_object(c, f"$.{field}"))) \
        .otherwise(to_int(c))


def first_event_time(events: Column, event_type: str) -> Column:
    """``time`` of the first element of ``events`` whose ``type`` is ``event_type``."""
    matching = F.filter(events, lambda e: e["type"] == F.lit(event_type))
    return to_int(F.get(matching, 0)["time"])


def ids_in_order(players: Column) -> Column:
    """Player ids of an array of players, in array order; ``[]`` when absent."""
    return F.coalesce(F.transform(players, lambda p: to_long(p["id"])),
                      F.array().cast("array<bigint>"))
