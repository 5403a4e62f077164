"""Catalogue rows next to each other: shared ephemerides, stars close together on the sky, neighbouring planets of a star."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import table
from tabkit.operators.cells import neighbours_in_cells
from tabkit.plans.catalogue import CLASS, KEY, STAR, catalogue

PERIOD, EPOCH, DEPTH = "koi_period", "koi_time0bk", "koi_depth"
# Two periods match if they differ by this share of the smaller one, two epochs
# if they are this many days off a whole number of periods.
PERIOD_SHARE, EPOCH_DAYS = 1e-4, 0.02
NEIGHBOUR_ARCSEC = 60.0
# Width of a band of periods, in the greatest difference of two that match.
BAND_SHARES = 4


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < math.inf)


def matching_ephemerides(cat: DataFrame) -> DataFrame:
    """Per row with a match: ``rowid, n_matches, deepest_rowid``.

    Rows of different stars match if their periods are nearly the same and their
    epochs lie a whole number of periods apart. Cells are bands of periods, parted by
    the epoch's phase. Over many periods, the small difference between two
    periods adds up to a shift of phase. A phase cell is twice as wide as that shift can
    be over the time between the first and the last epoch, so a row looks into two at most,
    and most rows look into one band.
    """
    rows = table.dedup_on_key(cat.select(col(KEY), col(STAR), *(col(c).cast("double").alias(c) for c in (PERIOD, EPOCH, DEPTH))), KEY)
    rows = rows.where(_finite(col(PERIOD)) & (col(PERIOD) > 0) & _finite(col(EPOCH)))
    epoch = col(EPOCH).cast("double")
    first, last = cat.where(_finite(epoch)).agg(F.min(epoch), F.max(epoch)).first()
    width = BAND_SHARES * math.log1p(PERIOD_SHARE)
    shift = EPOCH_DAYS + ((last or 0.0) - (first or 0.0) + EPOCH_DAYS) * 1.1 * width

    def cells(longest: Column, *offsets: float) -> list[Column]:
        """Cells of the row's phase, moved by each offset, if time is counted in the shortest period of the band of ``longest``."""
        band = F.floor(F.log(longest) / width)
        period = F.exp(band * width)
        number = F.greatest(F.floor(period / (2 * shift)), F.lit(1))
        phases = (F.pmod(col(EPOCH) - (first or 0.0) + o, period) / period for o in offsets)
        return [F.struct(band.alias("band"), F.least(F.floor(phase * number), number - 1).alias("phase")) for phase in phases]

    # The row with the smaller period looks for the other one, so a pair is found once.
    reach = col(PERIOD) * (1 + PERIOD_SHARE) * (1 + 1e-9)
    looked_into = F.array_distinct(F.array(*cells(col(PERIOD), -shift, shift), *cells(reach, -shift, shift)))
    met = neighbours_in_cells(rows, cells(col(PERIOD), 0.0)[0], looked_into, KEY)
    p, q = F.col(f"a.{PERIOD}"), F.col(f"b.{PERIOD}")
    ordered = (p < q) | ((p == q) & (F.col(f"a.{KEY}") < F.col(f"b.{KEY}")))
    apart = F.abs(F.col(f"a.{EPOCH}") - F.col(f"b.{EPOCH}"))
    off = F.abs(apart - F.round(apart / p) * p)
    pairs = met.where(ordered & (F.col(f"a.{STAR}") != F.col(f"b.{STAR}")) & (q - p <= PERIOD_SHARE * p) & (off <= EPOCH_DAYS))

    def side(own: str, other: str) -> Column:
        """What a pair tells one of its rows; narrow, since a row can have very many matches and all are sorted."""
        depth = F.coalesce(F.nanvl(F.col(f"{other}.{DEPTH}"), F.lit(-math.inf)), F.lit(-math.inf))
        return F.struct(F.col(f"{own}.{KEY}").alias(KEY), F.struct(depth.alias("depth"), (-F.col(f"{other}.{KEY}")).alias("key")).alias("match"))

    both = pairs.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    return both.groupBy(KEY).agg(F.count("*").alias("n_matches"), (-F.max("match")["key"]).alias("deepest_rowid"))


def ephemeris_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored candidates that share period and epoch with one of another star, so that one signal may contaminate the other."""
    return matching_ephemerides(catalogue(spark, table_dir))


EPHEMERIS_MATCHES_SQL = (
    "WITH c AS (SELECT rowid, kepid, koi_period AS p, koi_time0bk AS t, "
    "CASE WHEN isnan(koi_depth) THEN NULL ELSE koi_depth END AS depth FROM koi_cumulative "
    "WHERE koi_period > 0 AND isfinite(koi_period) AND isfinite(koi_time0bk) QUALIFY row_number() OVER (PARTITION BY rowid) = 1), "
    "m AS (SELECT a.rowid, b.rowid AS other, b.depth FROM c a JOIN c b ON a.kepid != b.kepid "
    "AND b.p BETWEEN a.p * 0.9998 AND a.p * 1.0002 "
    "WHERE abs(a.p - b.p) <= 0.0001 * least(a.p, b.p) "
    "AND abs(abs(a.t - b.t) - round(abs(a.t - b.t) / least(a.p, b.p)) * least(a.p, b.p)) <= 0.02) "
    "SELECT rowid, count(*) AS n_matches, first(other ORDER BY depth DESC NULLS LAST, other) AS deepest_rowid FROM m GROUP BY rowid"
)


def close_stars(cat: DataFrame, arcsec: float = NEIGHBOUR_ARCSEC) -> DataFrame:
    """Per star with another one within ``arcsec``: ``kepid, n_neighbours, nearest_kepid, separation`` in arcseconds.

    A star stands where its row with the smallest key puts it. Positions become points
    on a sphere, cut into cubes, so nothing is special about the poles or about
    where right ascension starts again.
    """
    position = F.min_by(F.struct(col("ra").cast("double").alias("ra"), col("dec").cast("double").alias("dec")), col(KEY))
    stars = cat.groupBy(col(STAR)).agg(position.alias("at")).select(col(STAR), "at.*").where(_finite(F.col("ra")) & F.col("dec").between(-90, 90))
    # Reduced first, so that the same place has the same coordinates.
    ra, dec = F.radians(F.pmod("ra", F.lit(360.0))), F.radians("dec")
    points = stars.select(col(STAR), (F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"), F.sin(dec).alias("z"))
    reach = 2 * math.sin(math.radians((arcsec + 0.001) / 3600) / 2)
    edge = 8 * reach

    def cells(*offsets: float) -> Column:
        axes = [F.array_distinct(F.array(*(F.floor((F.col(c) + o) / edge) for o in offsets))) for c in "xyz"]
        return F.flatten(
            F.transform(axes[0], lambda x: F.flatten(F.transform(axes[1], lambda y: F.transform(axes[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))))))
        )

    met = neighbours_in_cells(points, cells(0)[0], cells(-reach, reach), STAR)
    chord = F.sqrt(sum(F.pow(F.col(f"a.{c}") - F.col(f"b.{c}"), 2) for c in "xyz"))
    separation = F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0)))) * 3600
    pairs = met.where(F.col(f"a.{STAR}") != F.col(f"b.{STAR}")).select(F.col(f"a.{STAR}").alias(STAR), F.col(f"b.{STAR}").alias("other"), separation.alias("separation"))
    # Below a millionth of an arcsecond, differences are rounding errors of one position.
    nearest = F.min(F.struct(F.round("separation", 6), "other", "separation"))
    found = pairs.where(F.col("separation") <= arcsec).groupBy(STAR).agg(F.count("*").alias("n_neighbours"), nearest.alias("nearest"))
    return found.select(STAR, "n_neighbours", F.col("nearest.other").alias("nearest_kepid"), F.col("nearest.separation").alias("separation"))


def sky_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored stars with others within one arcminute, whose light may mix with theirs."""
    return close_stars(catalogue(spark, table_dir))


SKY_NEIGHBOURS_SQL = (
    "WITH s AS (SELECT kepid, radians(ra % 360) AS ra, radians(dec) AS dec FROM koi_cumulative "
    "WHERE true QUALIFY row_number() OVER (PARTITION BY kepid ORDER BY rowid) = 1), "
    "p AS (SELECT kepid, dec, cos(dec) * cos(ra) AS x, cos(dec) * sin(ra) AS y, sin(dec) AS z FROM s "
    "WHERE isfinite(ra) AND abs(dec) <= pi() / 2), "
    "m AS (SELECT a.kepid, b.kepid AS other, degrees(2 * asin(sqrt((a.x-b.x)**2 + (a.y-b.y)**2 + (a.z-b.z)**2) / 2)) * 3600 AS separation "
    "FROM p a JOIN p b ON b.dec BETWEEN a.dec - 0.0003 AND a.dec + 0.0003 AND a.kepid != b.kepid) "
    "SELECT kepid, count(*) AS n_neighbours, first(other ORDER BY round(separation, 6), other) AS nearest_kepid, "
    "min(separation) AS separation FROM m WHERE separation <= 60 GROUP BY kepid"
)


def neighbouring_periods(cat: DataFrame) -> DataFrame:
    """Per planet or candidate with a wider orbit after it in its star: ``kepid, inner_rowid, outer_rowid, period_ratio``.

    Orbits are put in order within bands of periods first, and the bands of a star
    are then chained, so a star with very many rows is spread over as many tasks as there are bands.
    """
    rows = table.dedup_on_key(cat.select(col(KEY), col(STAR), col(CLASS), col(PERIOD).cast("double").alias("period")), KEY)
    rows = rows.where(col(CLASS).isin("CONFIRMED", "CANDIDATE") & _finite(F.col("period")) & (F.col("period") > 0))
    bands = int(cat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(rows.approxQuantile("period", [i / bands for i in range(1, bands)], 1 / (4 * bands))))
    band = sum(((F.col("period") >= e).cast("int") for e in edges), F.lit(0))
    orbits = rows.select(col(STAR), band.alias("band"), F.struct("period", col(KEY).alias("rowid")).alias("orbit"))
    following = F.lead("orbit").over(Window.partitionBy(STAR, "band").orderBy("orbit"))
    firsts = orbits.groupBy(STAR, "band").agg(F.min("orbit").alias("first"))
    next_first = F.lead("first").over(Window.partitionBy(STAR).orderBy("band"))
    chained = orbits.withColumn("following", following).join(firsts.select(STAR, "band", next_first.alias("next_first")), [STAR, "band"])
    outer = F.coalesce("following", "next_first")
    return chained.where(outer.isNotNull()).select(
        STAR, F.col("orbit.rowid").alias("inner_rowid"), outer["rowid"].alias("outer_rowid"), (outer["period"] / F.col("orbit.period")).alias("period_ratio")
    )


def period_ratios(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratios of neighbouring orbital periods in the stored catalogue, to find systems in resonance."""
    return neighbouring_periods(catalogue(spark, table_dir))


PERIOD_RATIOS_SQL = (
    "WITH r AS (SELECT kepid, rowid, koi_period AS p FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'CANDIDATE') "
    "AND koi_period > 0 AND isfinite(koi_period) QUALIFY row_number() OVER (PARTITION BY rowid) = 1) "
    "SELECT kepid, rowid AS inner_rowid, lead(rowid) OVER w AS outer_rowid, lead(p) OVER w / p AS period_ratio FROM r "
    "WINDOW w AS (PARTITION BY kepid ORDER BY p, rowid) QUALIFY lead(rowid) OVER w IS NOT NULL"
)
