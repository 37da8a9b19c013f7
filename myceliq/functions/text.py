"""String and path expressions used across the catalog and dataset jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """The part of a path after its last '/' (the whole string if it has none)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_suffix(name: Column) -> Column:
    """The part after the last '.' of a file name, '' when it has no '.'."""
    return F.regexp_extract(name, r"\.([^.]*)$", 1)


def file_stem(name: Column) -> Column:
    """A file name without its suffix (the part before the last '.')."""
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def slashes(path: Column) -> Column:
    """Backslashes turned into forward slashes."""
    return F.translate(path, "\\", "/")


def leading_number(text: Column) -> Column:
    """The integer formed by the leading decimal digits, or 0 when there are none."""
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def tenant_name(client: Column, usecase: Column) -> Column:
    """Experiment and route name of a tenant: '<client>_<usecase>'."""
    return F.concat(client, F.lit("_"), usecase)
