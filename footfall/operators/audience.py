"""How many visitors of a place also visited one of its neighbours.

Neighbours are places in each other's box, as in ``footfall.operators.spatial``.
Visits are grouped by visitor first, so only places of one visitor are ever
compared, and most of them without a comparison: the grid's cells are a hair
narrower than the box's half-width, so two places in one cell are surely
neighbours. Only a place that is alone in its visitor's cell is tested against
that visitor's places in the cells around it. Every place meets a few such
loners at most, so the work grows with the visits, also for a visitor who has
been everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_visitors(visits: DataFrame, places: DataFrame, half_width: float) -> DataFrame:
    """One row per visited place: place, visitors and shared_visitors.

    ``visits`` has the columns visitor and place, repeats allowed; ``places``
    has place, latitude and longitude. A place without coordinates has no
    neighbours.
    """
    width = half_width * (1 - 1e-6)
    once = visits.select("visitor", "place").distinct()
    located = (once.join(places.where("latitude is not null and longitude is not null"), "place")
               .withColumns({"row": F.floor(F.col("latitude") / width), "cell": F.floor(F.col("longitude") / width)}))
    cells = located.groupBy("visitor", "row", "cell").agg(
        F.count("*").alias("together"), F.collect_list(F.struct("place", "latitude", "longitude")).alias("members"))

    def reach(coordinate: str):
        """Cells that a neighbour's coordinate can lie in."""
        at, room = F.col(coordinate), half_width * (1 + 1e-6)
        return F.explode(F.sequence(F.floor((at - room) / width), F.floor((at + room) / width)))

    alone = cells.where("together = 1").select("visitor", "row", "cell", F.explode("members").alias("one")).select(
        "visitor", "one.*", F.col("row").alias("own_row"), F.col("cell").alias("own_cell"))
    asking = (alone.withColumn("row", reach("latitude")).withColumn("cell", reach("longitude"))
              .where("row <> own_row or cell <> own_cell").drop("own_row", "own_cell"))
    near = F.exists("members", lambda other: (
        other.latitude.between(F.col("latitude") - half_width, F.col("latitude") + half_width)
        & other.longitude.between(F.col("longitude") - half_width, F.col("longitude") + half_width)))
    met = asking.join(cells.select("visitor", "row", "cell", "members"), ["visitor", "row", "cell"]).where(near)
    shared = (met.select("visitor", "place").distinct()
              .unionByName(cells.where("together > 1").select("visitor", F.explode("members.place").alias("place"))))
    counts = once.groupBy("place").agg(F.count("*").alias("visitors"))
    return (counts.join(shared.groupBy("place").agg(F.count("*").alias("shared_visitors")), "place", "left")
            .na.fill(0, ["shared_visitors"]))
