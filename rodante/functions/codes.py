"""Code lookups using small, static mappings."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at


def decode(
    code: Column, mapping: Mapping[str, str | int], default: str | None = None
) -> Column:
    """Look up `code` in `mapping`, returning `default` for unknown or null codes."""
    value = try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), code
    )
    return value if default is None else coalesce(value, lit(default))
