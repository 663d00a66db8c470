"""Stored recommendation lists: a JSON array of ``{"asin": id, "score": x}``
objects in rank order, as the serving store holds them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SCHEMA = "array<struct<asin:string,score:double>>"
ITEMS_TYPE = "array<struct<item_id:string,score:double>>"


def parse_list(value: str | Column = "value") -> Column:
    """Parse a stored list; null unless the text is a well-formed JSON array
    of objects (truncated or otherwise unreadable text gives null, and so
    does text after the array)."""
    v = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(v, LIST_SCHEMA)
    # The JSON functions stop at the end of the array; as the first of two
    # elements, an array followed by more text can't be read.
    alone = F.json_array_length(F.concat(F.lit("["), v, F.lit(",0]"))) == 2
    return F.when(F.json_array_length(v).isNotNull() & alone, parsed)


def items_from_list(parsed: Column) -> Column:
    """Rename the stored fields to ``(item_id, score)``, keeping order."""
    return F.transform(parsed, lambda x: F.struct(x["asin"].alias("item_id"), x["score"].alias("score")))


def list_to_json(items: Column, id_field: str = "item_id", score_field: str = "score") -> Column:
    """Serialise an ordered array of structs as the stored JSON list, with
    scores rounded to 4 decimals."""
    return F.to_json(
        F.transform(
            items,
            lambda x: F.struct(
                x[id_field].alias("asin"), F.round(x[score_field].cast("double"), 4).alias("score")
            ),
        )
    )


def empty_items() -> Column:
    return F.array().cast(ITEMS_TYPE)
