"""Place search operators: country-term resolution, radius joins, nearest-place lookups and
geocoding from stored answers.

Spatial joins never compare all pairs. Points are placed on the unit sphere and bucketed
into cubes whose side is the chord of the search radius; two points within the radius are
then at most one cube apart on every axis, so expanding one side to its 27 neighbouring
cubes and equi-joining on the cube id finds every candidate, and an exact haversine filter
keeps the true matches. Poles and the date line need no special case. Dense cities skew the
join; adaptive execution splits oversized partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.geo import (EARTH_RADIUS_KM, chord_for_km, haversine_km, location_key,
                                   unit_vector)
from bramble.functions.text import squeeze_ws
from bramble.operators.around import first_around
from bramble.session import durable

# Smallest cube side, so a zero radius still gives finite cube ids.
MIN_CELL = 1e-9

# Candidates in a cube, on average, when the search for the nearest one begins.
IN_CUBE = 1000


# Countries ---------------------------------------------------------------------------------

def country_lookup(countries: DataFrame) -> DataFrame:
    return countries.select("position", F.lower("name").alias("name_lower"), "code2", "code3")


def _country_keys(countries: DataFrame) -> DataFrame:
    """(key, tier, position, code2) for every way a folded term can hit a country.

    Tier 1 is the code, 2 the whole name, 3 every prefix (the empty one too), 4 every
    substring. Names are short, so a country yields at most a few thousand keys, and term
    resolution becomes an equi-join instead of a pattern scan per term.
    """
    n = F.lower(F.col("name"))
    L = F.length(n)
    prefixes = F.transform(F.sequence(F.lit(0), L), lambda k: F.substring(n, 1, k))
    subs = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(L, F.lit(1))),
                                 lambda i: F.transform(F.sequence(i, F.greatest(L, i)),
                                                       lambda j: F.substring(n, i, j - i + 1))))
    keys = F.array(
        F.struct(F.lower(F.col("code2")).alias("key"), F.lit(1).alias("tier")),
        F.struct(n.alias("key"), F.lit(2).alias("tier")))
    base = countries.select("position", "code2", F.explode(keys).alias("k"))
    pre = countries.select("position", "code2", F.explode(F.array_distinct(prefixes)).alias("key")) \
        .withColumn("tier", F.lit(3))
    sub = countries.select("position", "code2", F.explode(F.array_distinct(subs)).alias("key")) \
        .where(F.col("key") != "").withColumn("tier", F.lit(4))
    return base.select("k.key", "k.tier", "position", "code2").unionByName(pre.select("key", "tier", "position", "code2")) \
        .unionByName(sub.select("key", "tier", "position", "code2"))


def resolve_country_terms(terms: DataFrame, countries: DataFrame, term_col: str = "term") -> DataFrame:
    """Each term's two-letter code from the first tier that hits, lowest position within it.

    ``terms`` may hold any other columns (such as an index); misses are dropped and repeated
    terms keep their own rows. Terms are matched literally, never as patterns.
    """
    keys = _country_keys(countries)
    t = terms.withColumn("_key", F.lower(F.col(term_col)))
    distinct_terms = t.select("_key").distinct()
    best = distinct_terms.join(keys, distinct_terms._key == keys.key).groupBy("_key").agg(
        F.min_by(F.struct("code2", "tier"), F.struct("tier", "position")).alias("_b"))
    return t.join(best, "_key").select(*terms.columns, F.col("_b.code2").alias("code2"),
                                       F.col("_b.tier").cast("int").alias("tier"))


def terms_frame(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "term_index int, term string")


def resolve_country_ids(spark: SparkSession, countries: DataFrame, terms: Sequence[str]) -> list[str]:
    """Codes for a parameter list of terms: a code2 or wikiDataId as given, else a name term.

    The result is bounded by the length of ``terms``, so it is returned to the caller as a
    list and used as a literal IN filter, which Parquet scans can push down.
    """
    if not terms:
        return []
    t = terms_frame(spark, terms)
    by_id = t.join(countries.select(F.col("wikiDataId").alias("term"), "code2"), "term")
    by_term = resolve_country_terms(t.join(by_id.select("term_index"), "term_index", "left_anti"), countries)
    rows = by_id.select("code2").union(by_term.select("code2")).distinct().collect()
    return sorted(r[0] for r in rows)


def country_filter(include: Sequence[str] | None, exclude: Sequence[str] | None,
                   include_codes: Sequence[str], exclude_codes: Sequence[str],
                   col: str = "countryCode") -> Column:
    """Include list (none resolving matches nothing) AND NOT exclude list; exclusion wins."""
    cond = F.lit(True)
    if include:
        cond = cond & (F.col(col).isin(*include_codes) if include_codes else F.lit(False))
    if exclude and exclude_codes:
        cond = cond & ~F.col(col).isin(*exclude_codes)
    return cond


# Spatial joins -------------------------------------------------------------------------------

def _with_cell(df: DataFrame, lat: str, lon: str, side: float, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumn(f"{prefix}cx", F.floor(x / side).cast("bigint")) \
        .withColumn(f"{prefix}cy", F.floor(y / side).cast("bigint")) \
        .withColumn(f"{prefix}cz", F.floor(z / side).cast("bigint"))


def radius_pairs(origins: DataFrame, targets: DataFrame, radius_km: float,
                 o_lat: str = "o_lat", o_lon: str = "o_lon", t_lat: str = "t_lat", t_lon: str = "t_lon") -> DataFrame:
    """All (origin, target) row pairs within ``radius_km`` (inclusive), with ``distance_km``.

    Column names of the two sides must not collide. Origins are expanded to their 27
    neighbouring cubes; the equi-join on cube ids has no cross product.
    """
    side = max(chord_for_km(radius_km), MIN_CELL)
    o = _with_cell(origins, o_lat, o_lon, side, "_o")
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    o = o.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets)) \
        .withColumn("_dz", F.explode(offsets))
    o = o.select("*", (F.col("_ocx") + F.col("_dx")).alias("_kx"), (F.col("_ocy") + F.col("_dy")).alias("_ky"),
                 (F.col("_ocz") + F.col("_dz")).alias("_kz")).drop("_ocx", "_ocy", "_ocz", "_dx", "_dy", "_dz")
    t = _with_cell(targets, t_lat, t_lon, side, "_t")
    j = o.join(t, (o._kx == t._tcx) & (o._ky == t._tcy) & (o._kz == t._tcz))
    d = haversine_km(F.col(o_lat), F.col(o_lon), F.col(t_lat), F.col(t_lon))
    return j.withColumn("distance_km", d).where(F.col("distance_km") <= radius_km) \
        .drop("_kx", "_ky", "_kz", "_tcx", "_tcy", "_tcz")


def nearest(requests: DataFrame, candidates: DataFrame, request_key: str, candidate_key: str,
            r_lat: str = "o_lat", r_lon: str = "o_lon", c_lat: str = "t_lat", c_lon: str = "t_lon") -> DataFrame:
    """The nearest candidate of every request (ties by the lowest candidate key), exactly.

    The search begins with a radius that on average has about ``IN_CUBE`` candidates in a cube. Only requests
    without a candidate in it are asked again, with four times the radius, up to the other side of the globe.
    ``request_key`` is unique; requests without coordinates, and all of them if there is no candidate,
    are absent from the result.
    """
    asked = durable(requests.where(F.col(r_lat).isNotNull() & F.col(r_lon).isNotNull()).select(
        F.col(request_key).alias("key"), F.col(r_lat).alias("lat"), F.col(r_lon).alias("lon")))
    places = durable(candidates.where(F.col(c_lat).isNotNull() & F.col(c_lon).isNotNull()).select(
        F.col(candidate_key).alias("id"), F.col(c_lat).alias("lat"), F.col(c_lon).alias("lon"), F.lit(0).alias("value")))
    km, globe = EARTH_RADIUS_KM * math.sqrt(4 * math.pi * IN_CUBE / max(places.count(), 1)), 3.15 * EARTH_RADIUS_KM
    found = durable(first_around(asked, places, min(km, globe), 1))
    while km < globe:
        asked = durable(asked.join(found, "key", "left_anti"))
        if asked.isEmpty():
            break
        km *= 4
        found = found.unionByName(durable(first_around(asked, places, min(km, globe), 1)))
    return found.select(F.col("key").alias(request_key), F.col("id").alias(candidate_key), "distance_km")


# Geocoding -------------------------------------------------------------------------------

def geocode(address_book: DataFrame) -> DataFrame:
    """One row per normalized address: the agreed coordinates, a conflict flag and a key.

    Normal form: stripped, inner white space squeezed, lowercased. Coordinates are NULL when
    no row has them or rows disagree (conflict).
    """
    a = address_book.select(F.lower(squeeze_ws(F.col("address"))).alias("address"), "latitude", "longitude")
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    pair = F.when(has, F.struct("latitude", "longitude"))
    g = a.groupBy("address").agg(F.count_distinct(pair).alias("_n"), F.min(pair).alias("_p"))
    lat = F.when(F.col("_n") == 1, F.col("_p.latitude"))
    lon = F.when(F.col("_n") == 1, F.col("_p.longitude"))
    g = g.select("address", lat.alias("latitude"), lon.alias("longitude"), (F.col("_n") > 1).alias("conflict"))
    return g.withColumn("location", location_key(F.col("latitude"), F.col("longitude")))


def live(places: DataFrame) -> DataFrame:
    return places.where(F.col("deleted_at").isNull())
