"""Distance joins as grid-cell equi-joins.

Catalyst cannot turn ``distance <= r`` into an equi-join: a bare distance or
bounding-box predicate plans as a nested-loop join. Here each point gets the
one square cell that contains it, and each probing shape (a route segment or a
point) is expanded to every cell its bounding box, grown by the radius,
touches. The equi-join on the cell key then yields a superset of the pairs
within the radius, which an exact distance test trims.

Joins sort and merge on the cell, so busy cells can spill.
It is never broadcast from a static estimate: the probing side is an
explosion of its input (many cells per segment), which Spark's size estimate
does not multiply, so a broadcast chosen before running could hold a table
hundreds of times larger than estimated.

The exact distance is computed once per candidate pair behind a generator,
so the distance filter is not pushed into the join condition, where it
evaluated several times slower.

Matches of lines grow with the product of lines and points in a place, so they
are never moved: lines are dealt out by the place where they begin, and points
are sent to the places whose lines come near. What is grouped ``by_line``
afterwards stays there. A busy place is dealt into ``PLACE_GROUPS`` groups.

Long segments are cut into pieces of at most two cells before their cells are
listed, so a diagonal covers a band of cells rather than a square. Cells are
generated with ``explode(sequence(...))`` over plain columns, keeping the
arithmetic in generated code rather than in interpreted lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import point_segment_distance, with_xy
from ..functions.parse import with_computed_once

#: Centres of an anti join whose cells are sent to every task; nine cells each, about 1 KB.
BROADCAST_CENTRES = 50_000

#: Numbers that cells are hashed to, to tell which of them hold points; all of them take about 50 MB in each task's process.
CELL_MARKS = 1 << 20

#: The column that tells where a line begins. All matches of a line stay in the partition of its place; grouped by place and line, they aren't moved.
PLACE = "_place"
#: Degrees of longitude and latitude that a place spans, about a kilometre.
PLACE_DEGREES = (0.012, 0.009)
#: The lines of one place are dealt into so many groups, so that a busy place isn't one task.
PLACE_GROUPS = 4
#: Cells along each side of a block, in which all lines of a group meet the points.
BLOCK_CELLS = 5
#: Lines in a partition, about; their cells and matches are sorted there.
LINES_IN_PARTITION = 2_000

CELL_SHIFT = 4294967296  # 2**32: cell key = cx * 2**32 + cy, unique for int cell indices


def cell_key(cx: Column, cy: Column) -> Column:
    return cx.cast("long") * F.lit(CELL_SHIFT) + cy.cast("long")


def point_cell(x: Column, y: Column, cell_m: float) -> Column:
    return cell_key(F.floor(x / cell_m), F.floor(y / cell_m))


def explode_box_cells(df: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column, cell_m: float, out: str = "_cell") -> DataFrame:
    """One row per cell meeting the box [x0, x1] x [y0, y1], keyed in column ``out``.

    Two ``explode(sequence(...))`` generators over plain columns, so the box
    arithmetic stays in generated code.
    """
    ranged = df.withColumns({
        "_cx0": F.floor(x0 / cell_m), "_cx1": F.floor(x1 / cell_m),
        "_cy0": F.floor(y0 / cell_m), "_cy1": F.floor(y1 / cell_m),
    })
    return (
        ranged.withColumn("_cx", F.explode(F.sequence("_cx0", "_cx1")))
        .withColumn("_cy", F.explode(F.sequence("_cy0", "_cy1")))
        .withColumn(out, cell_key(F.col("_cx"), F.col("_cy")))
        .drop("_cx0", "_cx1", "_cy0", "_cy1", "_cx", "_cy")
    )


def clip_to_box(segs: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column) -> DataFrame:
    """Keep the part [_t0, _t1] of each segment inside a box (Liang-Barsky); drop segments outside it."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")

    def entry_exit(a: Column, d: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
        r_lo, r_hi = (lo - a) / d, (hi - a) / d
        inside = (a >= lo) & (a <= hi)
        enter = F.when(d == 0, F.when(inside, F.lit(0.0))).otherwise(F.least(r_lo, r_hi))
        leave = F.when(d == 0, F.when(inside, F.lit(1.0))).otherwise(F.greatest(r_lo, r_hi))
        return enter, leave

    ex, lx = entry_exit(F.col("ax"), dx, x0, x1)
    ey, ly = entry_exit(F.col("ay"), dy, y0, y1)
    clipped = segs.withColumns({
        "_t0": F.greatest(F.lit(0.0), ex, ey), "_t1": F.least(F.lit(1.0), lx, ly),
        "_ok": ex.isNotNull() & ey.isNotNull(),
    })
    return clipped.where(F.col("_ok") & (F.col("_t0") <= F.col("_t1"))).drop("_ok")


def explode_segment_cells(
    segs: DataFrame, radius: Column, cell_m: float, piece_m: float | None = None, extent: Column | None = None
) -> DataFrame:
    """One row per (segment, cell) for the cells within ``radius`` of the segment.

    With ``extent`` (a struct x0, y0, x1, y1 around the points to be matched)
    each segment is first clipped to that box grown by the radius: a point
    within the radius of a segment is within the radius of its clipped part,
    so this is exact, and a segment running far outside the data costs
    nothing. The kept part is cut into pieces no longer than ``piece_m``
    (default twice the cell) and each piece lists the cells of its box grown
    by the radius, so a long diagonal covers a band of cells. Neighbouring
    pieces may list a cell twice, which callers absorb.
    """
    piece_m = float(piece_m or 2 * cell_m)
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    if extent is None:
        parts = segs.withColumns({"_t0": F.lit(0.0), "_t1": F.lit(1.0)})
    else:
        # The extent (a scalar subquery) is attached once per row so the clip refers to it, not repeats it.
        framed = with_computed_once(segs, _extent=extent)
        x0, y0, x1, y1 = (F.col(f"_extent.{n}") for n in ("x0", "y0", "x1", "y1"))
        parts = clip_to_box(framed, x0 - radius, y0 - radius, x1 + radius, y1 + radius).drop("_extent")
    span = F.col("_t1") - F.col("_t0")
    pieces = parts.withColumn("_n", F.greatest(F.lit(1), F.ceil(F.hypot(dx, dy) * span / piece_m)).cast("int"))
    pieces = pieces.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    f0 = F.col("_t0") + span * F.col("_k") / F.col("_n")
    f1 = F.col("_t0") + span * (F.col("_k") + 1) / F.col("_n")
    pieces = pieces.withColumns({
        "_px0": F.col("ax") + dx * f0, "_py0": F.col("ay") + dy * f0,
        "_px1": F.col("ax") + dx * f1, "_py1": F.col("ay") + dy * f1,
    })
    cells = explode_box_cells(
        pieces,
        F.least("_px0", "_px1") - radius, F.least("_py0", "_py1") - radius,
        F.greatest("_px0", "_px1") + radius, F.greatest("_py0", "_py1") + radius,
        cell_m,
    )
    return cells.drop("_t0", "_t1", "_n", "_k", "_px0", "_py0", "_px1", "_py1")


def route_segments(routes: DataFrame, keys: list[str], route: str = "route", carry: list[str] | None = None) -> DataFrame:
    """One row per consecutive vertex pair of each route, ends projected to metres.

    Consecutive pairs are zipped and exploded first, then projected with plain
    column expressions. A route of n vertices gives n - 1 segments; repeated
    vertices give zero-length segments, which behave as points.
    """
    carry = carry or []
    n = F.size(route)
    pairs = F.zip_with(
        F.slice(route, 1, n - 1), F.slice(route, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    exploded = routes.where(n >= 2).select(
        *keys, *carry, F.explode(pairs).alias("_p")
    ).select(*keys, *carry, F.col("_p.a.lon").alias("_alon"), F.col("_p.a.lat").alias("_alat"),
             F.col("_p.b.lon").alias("_blon"), F.col("_p.b.lat").alias("_blat"))
    projected = with_xy(with_xy(exploded, "_alon", "_alat", "ax", "ay"), "_blon", "_blat", "bx", "by")
    return projected.select(*keys, *carry, "ax", "ay", "bx", "by")


def lines_points_within(
    lines: DataFrame,
    points: DataFrame,
    line_keys: list[str],
    point_keys: list[str],
    radius: str | float,
    cell_m: float = 50.0,
    condition: Column | None = None,
    line_carry: list[str] | None = None,
    point_carry: list[str] | None = None,
) -> DataFrame:
    """Pairs of (line, point) with planar distance <= radius, at their least distance.

    ``lines`` has the key columns and ``route`` (array of lon/lat structs);
    ``points`` has the key columns and ``longitude``/``latitude``. ``radius``
    is a metre constant or the name of a column of ``lines``. ``condition`` is
    an extra predicate over columns of both sides, applied before the
    per-pair minimum. Output: keys, carried columns, ``PLACE`` and ``distance``. Lines of equal keys
    begin at the same point.
    """
    line_carry = list(line_carry or [])
    point_carry = list(point_carry or [])
    radius_col = F.col(radius) if isinstance(radius, str) else F.lit(float(radius))
    if isinstance(radius, str) and radius not in line_carry:
        line_carry.append(radius)
    located = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    pts = (
        with_xy(located.select(*point_keys, *point_carry, "longitude", "latitude"), x="px", y="py")
        .drop("longitude", "latitude")
        .withColumn("_cell", point_cell(F.col("px"), F.col("py"), cell_m))
    )
    extent = pts.select(F.struct(F.min("px").alias("x0"), F.min("py").alias("y0"), F.max("px").alias("x1"), F.max("py").alias("y1"))).scalar()
    # Points come to the lines: there can be far more matches than lines and points, so matches stay where they are found.
    # Both sides of the join by place and cell already lie by place; without this setting, Spark would deal them anew by both.
    lines.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    partitions = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_IN_PARTITION))
    placed = lines.select(*line_keys, *line_carry, "route", _place(F.col("route"), line_keys).alias(PLACE)).repartition(partitions, PLACE)
    line_carry.append(PLACE)
    seg_cells = _in_occupied_cells(explode_segment_cells(route_segments(placed, line_keys, carry=line_carry), radius_col, cell_m, extent=extent), pts)
    line_cells = seg_cells.groupBy(*line_keys, *line_carry, "_cell").agg(F.collect_set(F.struct("ax", "ay", "bx", "by")).alias("_segments"))
    near = pts.join(seg_cells.select(PLACE, "_cell").distinct().hint("merge"), "_cell").repartition(partitions, PLACE)
    nearest = F.array_min(F.transform("_segments", lambda s: point_segment_distance(F.col("px"), F.col("py"), s["ax"], s["ay"], s["bx"], s["by"])))
    joined = with_computed_once(line_cells.join(near.hint("merge"), [PLACE, "_cell"]), distance=nearest)
    keep = F.col("distance") <= radius_col
    if condition is not None:
        keep = keep & condition
    return joined.where(keep).select(*line_keys, *line_carry, *point_keys, *point_carry, "distance")


def groups_points_within(
    lines: DataFrame, points: DataFrame, group: str, point_keys: list[str], radius: float, cell_m: float = 50.0, least: str | None = None
) -> DataFrame:
    """Pairs of a group of lines and a point within ``radius`` of any of them, each pair once.

    ``lines`` has ``group``, which many lines may share, and ``route``; ``points`` has the key columns and
    ``longitude``/``latitude``. With ``least``, a column of ``lines``, a line only counts for points of at least that ``severity``.

    A point lies in one cell, where all segments of the group are compared with it at once. Segments and points are
    dealt out by blocks of cells, so what is moved grows with lines and points, not with their pairs.
    """
    located = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    pts = with_xy(located, x="px", y="py").withColumn("_cell", point_cell(F.col("px"), F.col("py"), cell_m)).select(
        *point_keys, *(["severity"] if least and "severity" not in point_keys else []), "px", "py", "_cell", _block(F.col("_cell")).alias(PLACE))
    extent = pts.select(F.struct(F.min("px").alias("x0"), F.min("py").alias("y0"), F.max("px").alias("x1"), F.max("py").alias("y1"))).scalar()
    lines.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    partitions = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_IN_PARTITION))
    ends = ["ax", "ay", "bx", "by", *([least] if least else [])]
    segments = route_segments(lines, [group], carry=[least] if least else [])
    # A metre more absorbs rounding at the edges of blocks; cells outside the block are dropped below.
    dealt = explode_segment_cells(segments, F.lit(radius + 1.0), cell_m * BLOCK_CELLS, extent=extent).withColumnRenamed("_cell", PLACE)
    cells = explode_segment_cells(dealt.repartition(partitions, PLACE), F.lit(float(radius)), cell_m, extent=extent)
    cells = _in_occupied_cells(cells.where(_block(F.col("_cell")) == F.col(PLACE)), pts)
    groups = cells.groupBy(PLACE, "_cell", group).agg(F.collect_set(F.struct(*ends)).alias("_segments"))

    def meets(s: Column) -> Column:
        near = point_segment_distance(F.col("px"), F.col("py"), s["ax"], s["ay"], s["bx"], s["by"]) <= radius
        return near & (F.col("severity") >= s[least]) if least else near

    joined = groups.join(pts.repartition(partitions, PLACE).hint("merge"), [PLACE, "_cell"])
    return with_computed_once(joined, _meets=F.exists("_segments", meets)).where("_meets").select(group, *point_keys, PLACE)


def _block(cell: Column) -> Column:
    """The block that a cell belongs to, by its key."""
    cx = F.shiftright(cell + F.lit(CELL_SHIFT // 2), 32)
    return cell_key(F.floor(cx / BLOCK_CELLS), F.floor((cell - cx * F.lit(CELL_SHIFT)) / BLOCK_CELLS))


def _place(route: Column, keys: list[str]) -> Column:
    start = F.get(route, F.lit(0))
    at = [F.floor(start[name] / width) for name, width in zip(("lon", "lat"), PLACE_DEGREES)]
    return F.xxhash64(*at, F.pmod(F.xxhash64(*keys), F.lit(PLACE_GROUPS)))


def line_places(lines: DataFrame, line_keys: list[str], carry: list[str]) -> DataFrame:
    """The places in which matches of ``lines`` lie, once for each value of ``carry``."""
    return lines.select(*carry, _place(F.col("route"), line_keys).alias(PLACE)).distinct()


def by_line(matches: DataFrame, key: str) -> list[str]:
    """What to group ``matches`` by to get one group for each line, in its place if that is known."""
    return [PLACE, key] if PLACE in matches.columns else [key]


def _in_occupied_cells(cells: DataFrame, points: DataFrame) -> DataFrame:
    """``cells`` without most of those that hold none of ``points``.

    Cells are compared by a hash of ``CELL_MARKS`` values, so what is sent to every task is bounded; a cell that
    shares its value with an occupied one stays, and finds no point later.
    """
    mark = F.pmod(F.xxhash64("_cell"), F.lit(CELL_MARKS)).alias("_mark")
    return cells.select("*", mark).join(F.broadcast(points.select(mark).distinct()), "_mark", "left_semi").drop("_mark")


def points_points_within(
    probes: DataFrame,
    points: DataFrame,
    probe_keys: list[str],
    point_keys: list[str],
    radius: float,
    cell_m: float | None = None,
    probe_lonlat: tuple[str, str] = ("longitude", "latitude"),
    point_lonlat: tuple[str, str] = ("longitude", "latitude"),
    probe_carry: list[str] | None = None,
    point_carry: list[str] | None = None,
) -> DataFrame:
    """Every (probe, point) pair with planar distance <= radius, with ``distance``.

    Each probe lists the cells of its box grown by the radius and each point
    sits in one cell, so every pair is produced exactly once.
    """
    cell_m = float(cell_m or radius)
    probe_carry = probe_carry or []
    point_carry = point_carry or []
    probe_pts = with_xy(
        probes.where(F.col(probe_lonlat[0]).isNotNull() & F.col(probe_lonlat[1]).isNotNull()).select(
            *probe_keys, *probe_carry, F.col(probe_lonlat[0]).alias("_qlon"), F.col(probe_lonlat[1]).alias("_qlat")
        ),
        "_qlon", "_qlat", "qx", "qy",
    ).drop("_qlon", "_qlat")
    probe_cells = explode_box_cells(
        probe_pts, F.col("qx") - radius, F.col("qy") - radius, F.col("qx") + radius, F.col("qy") + radius, cell_m
    )
    pts = with_xy(
        points.where(F.col(point_lonlat[0]).isNotNull() & F.col(point_lonlat[1]).isNotNull()).select(
            *point_keys, *point_carry, F.col(point_lonlat[0]).alias("_plon"), F.col(point_lonlat[1]).alias("_plat")
        ),
        "_plon", "_plat", "px", "py",
    ).drop("_plon", "_plat").withColumn("_cell", point_cell(F.col("px"), F.col("py"), cell_m))
    joined = with_computed_once(
        probe_cells.join(pts.hint("merge"), "_cell"),
        distance=F.hypot(F.col("px") - F.col("qx"), F.col("py") - F.col("qy")),
    )
    return joined.where(F.col("distance") <= radius).drop("_cell", "px", "py", "qx", "qy")


def nearest_within(
    probes: DataFrame, points: DataFrame, probe_key: str, point_key: str, radius: float, limit: int = 1, levels: int = 6
) -> DataFrame:
    """The ``limit`` nearest points within ``radius`` of each probe: both keys, ``distance`` and ``rank``; ties by ``point_key``.

    Only as many pairs are made as that takes. Points are counted in cells of ``levels`` sizes, each half as wide
    as the last. If the nine cells around a probe hold ``limit`` points, the nearest ones are no farther away
    than the nine cells reach; the smallest such cells set how far the probe looks. In a dense place
    that is a few metres, and in an empty one the whole radius. Keys are unique.
    """
    def located(rows: DataFrame, key: str, x: str, y: str) -> DataFrame:
        placed = rows.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        return with_xy(placed.select(F.col(key), "longitude", "latitude"), x=x, y=y).drop("longitude", "latitude")

    def at_levels(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumn("_width", width(F.col("_level")))

    def width(level: Column) -> Column:
        return F.lit(float(radius)) / F.pow(F.lit(2.0), level)

    def cell(x: Column, y: Column) -> Column:
        return cell_key(F.floor(x / F.col("_width")), F.floor(y / F.col("_width")))

    from_x, from_y, to_x, to_y = (F.col(c) for c in ("_qx", "_qy", "_px", "_py"))
    asked = located(probes, probe_key, "_qx", "_qy")
    placed = at_levels(located(points, point_key, "_px", "_py")).withColumn("_cell", cell(to_x, to_y)).drop("_width")
    counts = placed.groupBy("_level", "_cell").agg(F.least(F.count(F.lit(1)), F.lit(limit)).alias("_n"))

    steps = F.array(*[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    around = at_levels(asked).select("*", F.inline(steps)).withColumn(
        "_cell", cell(from_x + F.col("_dx") * F.col("_width"), from_y + F.col("_dy") * F.col("_width")))
    enough = around.join(counts, ["_level", "_cell"]).groupBy(probe_key, "_level").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= limit)
    finest = enough.groupBy(probe_key).agg(F.max("_level").alias("_level"))
    ready = asked.join(finest, probe_key, "left").withColumn("_level", F.coalesce("_level", F.lit(0))).withColumn("_width", width(F.col("_level")))

    # The far corner of a neighbouring cell is two widths away along each axis; a little more absorbs rounding.
    reach = ready.withColumn("_reach", F.least(F.lit(float(radius)), F.col("_width") * (2 * 2 ** 0.5) + 1e-6))

    def span(at: Column) -> Column:
        return F.explode(F.sequence(F.floor((at - F.col("_reach")) / F.col("_width")), F.floor((at + F.col("_reach")) / F.col("_width"))))

    cells = reach.withColumn("_cx", span(from_x)).withColumn("_cy", span(from_y))
    looked = cells.withColumn("_cell", cell_key(F.col("_cx"), F.col("_cy"))).drop("_cx", "_cy", "_width")
    pairs = with_computed_once(looked.join(placed.hint("merge"), ["_level", "_cell"]), distance=F.hypot(to_x - from_x, to_y - from_y))
    order = Window.partitionBy(probe_key).orderBy("distance", point_key)
    near = pairs.where(F.col("distance") <= F.col("_reach")).select(probe_key, point_key, "distance")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def anti_within(
    rows: DataFrame,
    centres: DataFrame,
    radius: float,
    rows_lonlat: tuple[str, str],
    centres_lonlat: tuple[str, str] = ("longitude", "latitude"),
    cell_m: float | None = None,
) -> DataFrame:
    """Rows of ``rows`` with no centre within ``radius`` (repeats and columns kept).

    A left anti join on the cell key with the exact distance as its residual
    condition, so no pairs are materialised. The centres are counted first: up to
    ``BROADCAST_CENTRES`` of them go to every task, so that ``rows`` stay where they are;
    beyond, both sides are joined by cell.
    """
    cell_m = float(cell_m or radius)
    centre_pts = with_xy(
        centres.where(F.col(centres_lonlat[0]).isNotNull() & F.col(centres_lonlat[1]).isNotNull()).select(
            F.col(centres_lonlat[0]).alias("_slon"), F.col(centres_lonlat[1]).alias("_slat")
        ),
        "_slon", "_slat", "_sx", "_sy",
    ).drop("_slon", "_slat")
    centre_cells = explode_box_cells(
        centre_pts, F.col("_sx") - radius, F.col("_sy") - radius, F.col("_sx") + radius, F.col("_sy") + radius, cell_m
    )
    if centres.count() <= BROADCAST_CENTRES:
        centre_cells = F.broadcast(centre_cells)
    probe = with_xy(rows, rows_lonlat[0], rows_lonlat[1], "_rx", "_ry").withColumn(
        "_rcell", point_cell(F.col("_rx"), F.col("_ry"), cell_m)
    )
    cond = (probe["_rcell"] == centre_cells["_cell"]) & (
        F.hypot(probe["_rx"] - centre_cells["_sx"], probe["_ry"] - centre_cells["_sy"]) <= radius
    )
    return probe.join(centre_cells, cond, "left_anti").drop("_rx", "_ry", "_rcell")
