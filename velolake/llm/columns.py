"""Columns of the input that an operator must not touch."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_input_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator name its helper columns with a leading underscore, whatever columns its input has.

    Input columns with such names are renamed while the operator works, and get their names back.
    """
    @wraps(operator)
    def applied(rows: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {name: f"input {name}" for name in rows.columns if name.startswith("_")}
        result = operator(rows.withColumnsRenamed(aside), *args, **kwargs)
        return result.withColumnsRenamed({new: name for name, new in aside.items()})

    return applied
