"""Reading values out of the ordered (action_type, value) lists of a report row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_action(actions, action_type: str, tolerant: bool = False) -> Column:
    """Value of the first entry whose type equals ``action_type`` exactly, as a double.

    0 when the list is null or empty, nothing matches, or the matching entry
    carries no value. Later entries of the same type are ignored, so a
    repeated ``purchase`` counts once and ``omni_purchase`` never counts.
    """
    arr = _c(actions)
    # 1-based index of the first entry of that type (0 when none): plain
    # array functions, so the lookup stays inside generated code.
    idx = F.array_position(arr["action_type"], F.lit(action_type))
    match = F.get(arr, (idx - F.lit(1)).cast("int"))
    value = match["value"].try_cast("double") if tolerant else match["value"].cast("double")
    return F.coalesce(value, F.lit(0.0))


def first_element_value(actions, tolerant: bool = False) -> Column:
    """Value of element 0 whatever its type: null for a null or empty list, 0 when valueless."""
    arr = _c(actions)
    value = F.get(arr, 0)["value"]
    return F.when(F.coalesce(F.size(arr), F.lit(-1)) > 0,
                  F.coalesce(value.try_cast("double") if tolerant else value.cast("double"), F.lit(0.0)))
