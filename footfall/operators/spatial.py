"""Box neighbours: a range self-join expressed as a grid equi-join.

Two points are neighbours when their latitudes and their longitudes each
differ by at most ``half_width`` degrees (bounds inclusive, in double
arithmetic), and they are different entities. A plain range predicate would
plan a nested-loop join; instead each point is assigned to a square cell a
hair wider than ``half_width``, so any neighbour lies in one of the nine cells
around it. Points are joined on the cell key (a hash join), and the exact box
test is applied to the candidates.

The pair list (``box_neighbor_pairs``) is inherently as large as its output.
The per-point figures (``neighbor_stats``) avoid pairs: identical coordinates
are collapsed into one weighted location, and box totals are running sums
over latitude strips wholly inside the box, with exact pairwise tests only in
the two thin edge strips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import round3

# The nine neighbouring cell offsets (own cell included).
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cell_width(half_width: float) -> float:
    # Slightly wider than the box half-width, so rounding in the division can
    # never push a true neighbour two cells away.
    return half_width * (1.0 + 1e-6)


def _with_cells(df: DataFrame, lat: str, lon: str, half_width: float) -> DataFrame:
    w = _cell_width(half_width)
    return df.withColumn("__cx", F.floor(F.col(lat) / F.lit(w))).withColumn("__cy", F.floor(F.col(lon) / F.lit(w)))


def _in_box(a_lat, a_lon, b_lat, b_lon, half_width: float):
    h = F.lit(float(half_width))
    return b_lat.between(a_lat - h, a_lat + h) & b_lon.between(a_lon - h, a_lon + h)


def _probe(df: DataFrame) -> DataFrame:
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    return (
        df.withColumn("__off", F.explode(offsets))
        .withColumn("__cx", F.col("__cx") + F.col("__off.dx"))
        .withColumn("__cy", F.col("__cy") + F.col("__off.dy"))
        .drop("__off")
    )


def box_neighbor_pairs(
    points: DataFrame,
    id_col: str = "business_id",
    lat: str = "latitude",
    lon: str = "longitude",
    value: str = "stars",
    half_width: float = 0.00724,
) -> DataFrame:
    """Every ordered pair (id, neighbour id) within the box, with the neighbour's value."""
    located = _with_cells(points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon, half_width)
    a = _probe(located.select(F.col(id_col).alias("__a"), F.col(lat).alias("__alat"), F.col(lon).alias("__alon"), "__cx", "__cy"))
    b = located.select(
        F.col(id_col).alias("neighbor_id"),
        F.col(lat).alias("__blat"),
        F.col(lon).alias("__blon"),
        F.col(value).alias("neighbor_value"),
        "__cx",
        "__cy",
    )
    cond = (F.col("__a") != F.col("neighbor_id")) & _in_box(
        F.col("__alat"), F.col("__alon"), F.col("__blat"), F.col("__blon"), half_width
    )
    return a.join(b, ["__cx", "__cy"]).where(cond).select(
        F.col("__a").alias(id_col), "neighbor_id", "neighbor_value"
    )


def _running_sums(events: DataFrame, block: list[str], block_rows: int, pieces: int = 1024) -> DataFrame:
    """Running sums of ``pn``, ``ps``, ``pnv`` in (``key``, ``kind``) order within each block.

    Returned as ``cn``, ``cs``, ``cnv`` on every event. A block with more than
    ``block_rows`` events is cut into up to ``pieces`` sorted sub-ranges at
    approximate quantiles of ``key``; each sub-range is summed in its own task
    and offset by the totals of the sub-ranges before it, so no task sorts a
    whole dense block. Whether any block is dense is checked first (one small
    aggregate); without one, each block is summed in a single sorted pass.
    """
    sizes = events.groupBy(*block).agg(F.count(F.lit(1)).alias("__m"))
    dense = sizes.where(F.col("__m") > block_rows).select(*block)
    if dense.limit(1).count() == 0:
        # No dense block: one sorted pass per block.
        run = Window.partitionBy(*block).orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
        return events.select(
            *block, "key", "kind", "qlat", "qlon",
            F.sum("pn").over(run).alias("cn"), F.sum("ps").over(run).alias("cs"), F.sum("pnv").over(run).alias("cnv"),
        )
    probs = [i / pieces for i in range(1, pieces)]
    cuts = (
        events.join(dense, block, "left_semi")
        .groupBy(*block)
        .agg(F.percentile_approx("key", probs, 10 * pieces).alias("__cuts"))
    )
    # Equal keys always share a sub-range, so ties keep their (key, kind) order.
    tagged = events.join(cuts, block, "left").withColumn(
        "__sub", F.coalesce(F.size(F.filter("__cuts", lambda c: c < F.col("key"))), F.lit(0))
    ).drop("__cuts")
    part = [*block, "__sub"]
    run = Window.partitionBy(*part).orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    within = tagged.select(
        *part, "key", "kind", "qlat", "qlon",
        F.sum("pn").over(run).alias("rn"), F.sum("ps").over(run).alias("rs"), F.sum("pnv").over(run).alias("rnv"),
    )
    earlier = Window.partitionBy(*block).orderBy("__sub").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*part).agg(F.sum("pn").alias("tn"), F.sum("ps").alias("ts"), F.sum("pnv").alias("tnv"))
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("tn").over(earlier), F.lit(0)).alias("on"),
        F.coalesce(F.sum("ts").over(earlier), F.lit(0.0)).alias("os"),
        F.coalesce(F.sum("tnv").over(earlier), F.lit(0)).alias("onv"),
    )
    return within.join(offsets, part).select(
        *block, "key", "kind", "qlat", "qlon",
        (F.col("rn") + F.col("on")).alias("cn"),
        (F.col("rs") + F.col("os")).alias("cs"),
        (F.col("rnv") + F.col("onv")).alias("cnv"),
    )


def _box_totals(locations: DataFrame, half_width: float, strips_per_box: int, block_rows: int) -> DataFrame:
    """Per location, the sums of ``__n``, ``__s``, ``__nv`` over all locations in its box (itself included).

    Latitude is cut into strips of width ``half_width / strips_per_box``.
    For a location, the strips that lie wholly inside its latitude range
    (with a margin far above rounding error) are counted without pairs: the
    locations of each (strip, longitude cell) block and the location's two
    longitude bounds are sorted together, and a running sum gives the total
    between the bounds. Only the two edge strips, partly inside the range,
    are matched pairwise with the exact box test. The work is linear in the
    number of locations plus the locations in thin edge strips, rather than
    quadratic in the density of a cell.
    """
    h = float(half_width)
    w = h / strips_per_box
    eps = 1e-9
    cw = _cell_width(h)
    lat, lon = F.col("__lat"), F.col("__lon")
    base = locations.withColumn("__s", F.floor(lat / F.lit(w))).withColumn("__x", F.floor(lon / F.lit(cw)))
    # Points: one event each.
    points = base.select(
        F.col("__s").alias("strip"), F.col("__x").alias("cell"), lon.alias("key"), F.lit(1).alias("kind"),
        F.lit(None).cast("double").alias("qlat"), F.lit(None).cast("double").alias("qlon"),
        F.col("__n").alias("pn"), F.col("__s_sum").alias("ps"), F.col("__nv").alias("pnv"),
    )
    # Strips each location's latitude range touches, classified full or edge.
    lo_lat, hi_lat = lat - F.lit(h), lat + F.lit(h)
    strips = base.select(
        lat.alias("qlat"), lon.alias("qlon"), F.col("__x").alias("qcell"),
        F.explode(F.sequence(F.floor((lo_lat - F.lit(eps)) / F.lit(w)), F.floor((hi_lat + F.lit(eps)) / F.lit(w)))).alias("strip"),
    ).withColumn(
        "full",
        (F.col("strip") * F.lit(w) - F.lit(eps) >= F.col("qlat") - F.lit(h))
        & ((F.col("strip") + 1) * F.lit(w) + F.lit(eps) <= F.col("qlat") + F.lit(h)),
    ).withColumn("cell", F.explode(F.array(F.col("qcell") - 1, F.col("qcell"), F.col("qcell") + 1)))
    # Full strips: two bound events per (strip, cell).
    bounds = strips.where(F.col("full")).select(
        "strip", "cell", "qlat", "qlon",
        F.explode(F.array(
            F.struct((F.col("qlon") - F.lit(h)).alias("key"), F.lit(0).alias("kind")),
            F.struct((F.col("qlon") + F.lit(h)).alias("key"), F.lit(2).alias("kind")),
        )).alias("__b"),
    ).select(
        "strip", "cell", F.col("__b.key").alias("key"), F.col("__b.kind").alias("kind"), "qlat", "qlon",
        F.lit(0).cast("bigint").alias("pn"), F.lit(0.0).alias("ps"), F.lit(0).cast("bigint").alias("pnv"),
    )
    events = points.unionByName(bounds)
    swept = _running_sums(events, ["strip", "cell"], block_rows).where(F.col("kind") != 1)
    sign = F.when(F.col("kind") == 2, F.lit(1)).otherwise(F.lit(-1))
    inside = swept.groupBy("qlat", "qlon").agg(
        F.sum(sign * F.col("cn")).alias("tn"), F.sum(sign * F.col("cs")).alias("ts"), F.sum(sign * F.col("cnv")).alias("tnv")
    )
    # Edge strips: exact pairwise test against the locations of those blocks.
    edge = strips.where(~F.col("full")).select("strip", "cell", "qlat", "qlon")
    cand = base.select(
        F.col("__s").alias("strip"), F.col("__x").alias("cell"), lat.alias("blat"), lon.alias("blon"),
        F.col("__n").alias("pn"), F.col("__s_sum").alias("ps"), F.col("__nv").alias("pnv"),
    )
    near = _in_box(F.col("qlat"), F.col("qlon"), F.col("blat"), F.col("blon"), h)
    rim = edge.join(cand, ["strip", "cell"]).where(near).groupBy("qlat", "qlon").agg(
        F.sum("pn").alias("tn"), F.sum("ps").alias("ts"), F.sum("pnv").alias("tnv")
    )
    both = inside.unionByName(rim).groupBy("qlat", "qlon").agg(
        F.sum("tn").alias("__tn"), F.sum("ts").alias("__ts"), F.sum("tnv").alias("__tnv")
    )
    return both.select(F.col("qlat").alias("__lat"), F.col("qlon").alias("__lon"), "__tn", "__ts", "__tnv")


def neighbor_stats(
    points: DataFrame,
    id_col: str = "business_id",
    lat: str = "latitude",
    lon: str = "longitude",
    value: str = "stars",
    half_width: float = 0.00724,
    count_name: str = "nearby_restaurant_count",
    mean_name: str = "avg_nearby_stars",
    carry: tuple[str, ...] = (),
    strips_per_box: int = 4,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Per point: number of neighbours and the mean of their non-null values (3 places).

    ``points`` must hold one row per ``id_col``. Points without coordinates
    have 0 neighbours and a null mean. ``carry`` columns are passed through.
    Points at identical coordinates are collapsed into one weighted location;
    each location's box totals (itself included) come from ``_box_totals``,
    and each point then removes itself. ``block_rows`` bounds the events one
    task sorts for a single dense block.
    """
    v = F.col(value)
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    locations = located.groupBy(F.col(lat).alias("__lat"), F.col(lon).alias("__lon")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("__s_sum"),
        F.count(v).alias("__nv"),
    )
    totals = _box_totals(locations, half_width, strips_per_box, block_rows)
    per_point = points.join(totals, (F.col(lat) == F.col("__lat")) & (F.col(lon) == F.col("__lon")), "left")
    own_v = F.when(v.isNotNull(), v).otherwise(F.lit(0.0))
    own_nv = F.when(v.isNotNull(), 1).otherwise(0)
    n = F.coalesce(F.col("__tn") - 1, F.lit(0))
    nv = F.coalesce(F.col("__tnv") - own_nv, F.lit(0))
    s = F.coalesce(F.col("__ts") - own_v, F.lit(0.0))
    return per_point.select(
        F.col(id_col),
        *[F.col(c) for c in carry],
        n.cast("bigint").alias(count_name),
        F.when(nv > 0, round3(s / nv)).cast("double").alias(mean_name),
    )
