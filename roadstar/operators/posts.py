"""Places for rescue posts that bring help to the most accidents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import highway_number, whole_metres

#: How many posts to place, and how far along its highway each one reaches.
POSTS, REACH_KM = 20, 25

_PLACED = "br int, km long, novos long, metros double"


def posts_of_highway(cells: pd.DataFrame, posts: int, reach: int) -> pd.DataFrame:
    """Up to ``posts`` places on one highway, each where it reaches the most accidents not yet reached.

    ``cells`` has a row per kilometre with accidents: ``cell``, ``n`` accidents
    there, ``n0`` of them exactly on the kilometre mark, and ``past``, the metres
    by which all lie beyond it.
    """
    cells = cells.sort_values("cell")
    at = cells["cell"].to_numpy()
    n, n0, past = (cells[c].to_numpy().copy() for c in ("n", "n0", "past"))
    places = np.unique(at[:, None] + np.arange(-reach, reach + 1))
    # Cells before a post, those from it on, and the one whose mark is the last metre reached.
    first, here, last = (np.searchsorted(at, places + d) for d in (-reach, 0, reach))
    edge = (last < len(at)) & (at[np.minimum(last, len(at) - 1)] == places + reach)
    found = []
    while len(found) < posts and n.sum():
        total = lambda values: np.concatenate([[0], np.cumsum(values)])
        count, metres = total(n), total(1000 * (at - at[0]) * n + past)
        on_edge = np.where(edge, n0[np.minimum(last, len(at) - 1)], 0)
        reached = count[last] - count[first] + on_edge
        mark = 1000 * (places - at[0])
        distance = (
            mark * (count[here] - count[first]) - (metres[here] - metres[first])
            + (metres[last] - metres[here]) - mark * (count[last] - count[here]) + 1000 * reach * on_edge
        )
        best = np.lexsort((places, distance, -reached))[0]
        found.append((cells["br"].iloc[0], places[best], reached[best], float(distance[best])))
        n[first[best]:last[best]] = n0[first[best]:last[best]] = past[first[best]:last[best]] = 0
        if edge[best]:
            n[last[best]] -= n0[last[best]]
            n0[last[best]] = 0
    return pd.DataFrame(found, columns=["br", "km", "novos", "metros"])


def rescue_posts(accidents: DataFrame, posts: int = POSTS, reach_km: int = REACH_KM) -> DataFrame:
    """(ordem, br, km, acidentes_novos, parte_alcancada) of posts chosen one after another.

    ``accidents`` has ``br`` and ``km`` as staged; rows without either are left
    out.  Each post stands where it reaches the most accidents that no earlier
    one does; ties go to the smaller sum of distances, highway and kilometre.

    Posts on different highways don't affect each other, and on one highway each
    is worth no more than the one before.  So every highway places its own, and
    the best of all follow in order.  Accidents are counted per kilometre first:
    a highway's task holds as many rows as it has kilometres.
    """
    placed = accidents.select(highway_number("br").alias("br"), whole_metres("km").alias("m")).dropna()
    cell = F.floor(F.col("m") / 1000).cast("long")
    beyond = F.col("m") - 1000 * cell
    cells = placed.groupBy("br", cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(beyond == 0).alias("n0"), F.sum(beyond).alias("past")
    )
    chosen = cells.groupBy("br").applyInPandas(lambda rows: posts_of_highway(rows, posts, reach_km), _PLACED)
    order = [F.desc("novos"), "metros", "br", "km"]
    best = chosen.orderBy(*order).limit(posts)
    total = cells.agg(F.sum("n")).scalar()
    # At most one row per post is left here.
    so_far = F.sum("novos").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return best.select("*", F.row_number().over(Window.orderBy(*order)).alias("ordem"), so_far.alias("so_far")).select(
        "ordem", "br", F.col("km").cast("int").alias("km"), F.col("novos").alias("acidentes_novos"),
        (F.col("so_far") / total).alias("parte_alcancada"),
    )
