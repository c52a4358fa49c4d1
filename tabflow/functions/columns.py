"""Helpers for column references and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it literally, even if it contains dots, hyphens or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the column `name`, escaping any special characters."""
    return col(quoted(name))


def constant(value: list[Any], data_type: str) -> Column:
    """Build a possibly nested array literal, sent to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))
