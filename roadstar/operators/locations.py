"""Police units and coordinates of locations, from the accident lines seen there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions import null_if_missing
from roadstar.operators.dimensions import DIMENSIONS, conform, with_member_key
from roadstar.operators.upserts import LANDING_ORDER

#: Columns that are taken together, from one line.
TOGETHER = (("regional", "delegacia", "uop"), ("latitude", "longitude"))
DETAILS = tuple(c for group in TOGETHER for c in group)


def detailed_locations(staged: DataFrame) -> DataFrame:
    """The location dimension with its police units and coordinates filled in.

    ``staged`` holds staged rows with their landing columns and the raw text of
    ``DETAILS``.  Each group of columns comes from the member's line landed
    last that has all of them; if none has, the group is NULL.
    """
    spec = DIMENSIONS["dm_local"]
    rows = staged.select(*spec.attributes(), *LANDING_ORDER, *(null_if_missing(c).alias(f"_{c}") for c in DETAILS))

    def latest(group: tuple[str, ...]) -> F.Column:
        whole = F.struct(*LANDING_ORDER, *(F.col(f"_{c}").alias(c) for c in group))
        return F.max(F.when(sum(F.col(f"_{c}").isNull().cast("int") for c in group) == 0, whole))

    members = rows.groupBy(*spec.attribute_names).agg(*(latest(g).alias(f"_from_{i}") for i, g in enumerate(TOGETHER)))
    filled = members.select(*spec.attribute_names, *(F.col(f"_from_{i}.{c}") for i, g in enumerate(TOGETHER) for c in g))
    return conform(with_member_key(filled, "dm_local"), "dm_local")
