"""Gazetteer jobs over ``countries``, ``country_regions``, ``places`` and ``address_book``.

Searches are one filter over the places scan (type, name, population, country and
deletion rules ANDed, so Parquet receives the pushed predicates) followed by distributed
numbering. Distance work uses the cube-cell radius join in ``operators.geo``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.functions.geo import EARTH_RADIUS_KM, KM_PER_MILE, haversine_km, radius_km, to_unit
from bramble.functions.text import squeeze_ws
from bramble.operators import geo as G
from bramble.operators.around import first_around
from bramble.operators.filters import deleted_filter, name_filter, range_filter, type_filter
from bramble.operators.ordering import paginate, positions, small_positions, top_k
from bramble.session import durable
from bramble.sources.mirror import sync_mirror
from bramble.sources.pages import flatten_json_pages
from bramble.sources.tables import read_table

PLACE_COLUMNS = ["id", "wikiDataId", "type", "name", "countryCode", "regionCode", "latitude", "longitude",
                 "population"]
ALL_TYPES = ["CITY", "ADM2", "ISLAND"]
# Filters of a place search that every live place passes.
ANY_PLACE = {"prefix": None, "min_population": None, "include_countries": None, "exclude_countries": None}


def by_population():
    """Largest population first, NULL last, then id."""
    return [F.col("population").desc_nulls_last(), F.col("id").asc()]


def by_id():
    return [F.col("id").asc()]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.country_lookup(_t(spark, tables_dir, "countries"))


def resolve_countries(spark: SparkSession, tables_dir: str,
                      terms: Sequence[str] = ("Canada", "United Stat", "gb", "land", "Atlantis", "canada")) -> DataFrame:
    return G.resolve_country_terms(G.terms_frame(spark, list(terms)), _t(spark, tables_dir, "countries"))


def find_countries(spark: SparkSession, tables_dir: str, currency: str | None = "EUR",
                   name: str | None = None, prefix: str | None = "s") -> DataFrame:
    c = _t(spark, tables_dir, "countries")
    cond = name_filter(name, prefix)
    if currency is not None:
        cond = cond & F.array_contains("currencyCodes", currency)
    return c.where(cond).select("position", "code2", "code3", "name", "wikiDataId", "currencyCodes")


def search_places(spark: SparkSession, tables_dir: str, types: Sequence[str] = tuple(ALL_TYPES),
                  name: str | None = None, prefix: str | None = "san", min_population: int | None = 10000,
                  max_population: int | None = None,
                  include_countries: Sequence[str] | None = ("US", "Canada"),
                  exclude_countries: Sequence[str] | None = ("Mexico",),
                  deleted: str = "NONE", as_of: datetime | None = None,
                  location: tuple[float, float] | None = None, radius: float = 100.0,
                  unit: str = "KM") -> DataFrame:
    """Places passing every search rule (unnumbered). Country terms resolve first, to codes.
    With a ``location`` (latitude, longitude), only places within the radius of it pass."""
    countries = _t(spark, tables_dir, "countries")
    inc = G.resolve_country_ids(spark, countries, list(include_countries or []))
    exc = G.resolve_country_ids(spark, countries, list(exclude_countries or []))
    cond = (type_filter(list(types)) & name_filter(name, prefix)
            & range_filter("population", min_population, max_population)
            & G.country_filter(include_countries, exclude_countries, inc, exc)
            & deleted_filter(deleted, as_of))
    if location is not None:
        cond = cond & _within(*location, radius_km(radius, unit))
    return _t(spark, tables_dir, "places").where(cond).select(*PLACE_COLUMNS)


def _within(latitude: float, longitude: float, km: float):
    """Inside a circle. The band of latitudes around it reaches the Parquet scan."""
    band = math.degrees(km / EARTH_RADIUS_KM) + 1e-6
    return F.col("latitude").between(latitude - band, latitude + band) & (
        haversine_km(F.lit(latitude), F.lit(longitude), F.col("latitude"), F.col("longitude")) <= km)


def _numbered(df: DataFrame, order) -> DataFrame:
    return positions(df, order).select("position", *PLACE_COLUMNS)


def find_places(spark: SparkSession, tables_dir: str, sort: Sequence[str] = ("-population",),
                columns: Sequence[str] = tuple(PLACE_COLUMNS), **params) -> DataFrame:
    """Search results numbered in the order of the ``sort`` columns (a leading '-' puts the largest
    first; NULL comes last), then by id. By default the largest population is first."""
    order = [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last() for c in sort]
    found = positions(search_places(spark, tables_dir, **params), [*order, F.col("id").asc()])
    return found.select("position", *columns)


def find_cities(spark: SparkSession, tables_dir: str, include_districts: bool = False, **params) -> DataFrame:
    types = ["CITY", "ADM2"] if include_districts else ["CITY"]
    return _numbered(search_places(spark, tables_dir, types=types, **params), by_id())


def find_districts(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    params = {"prefix": None, "min_population": 0, **params}
    return _numbered(search_places(spark, tables_dir, types=["ADM2"], **params), by_id())


def find_islands(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    params = {"prefix": None, "min_population": None, "include_countries": None,
              "exclude_countries": None, **params}
    return _numbered(search_places(spark, tables_dir, types=["ISLAND"], **params), by_population())


def place_search_page(spark: SparkSession, tables_dir: str, offset: int = 20, limit: int = 10,
                      **params) -> DataFrame:
    """One page of the place search in its position order, plus the total match count."""
    found = search_places(spark, tables_dir, **params)
    page = paginate(found, by_population(), offset, limit)
    return page.select(F.col("position").cast("bigint"), *PLACE_COLUMNS, "total_count")


def _country_code(spark: SparkSession, tables_dir: str, country_id: str | None, country: str | None) -> str | None:
    """A single country's code: ``country_id`` (code2 or wikiDataId) wins over a name term."""
    countries = _t(spark, tables_dir, "countries")
    if country_id is not None:
        rows = countries.where((F.col("code2") == country_id) | (F.col("wikiDataId") == country_id)) \
            .orderBy("position").select("code2").limit(1).collect()
        return rows[0][0] if rows else None
    if country is not None:
        rows = G.resolve_country_terms(G.terms_frame(spark, [country]), countries).select("code2").collect()
        return rows[0][0] if rows else None
    return None


def find_regions(spark: SparkSession, tables_dir: str, country_id: str | None = None,
                 country: str | None = "United Kingdom", name: str | None = None) -> DataFrame:
    code = _country_code(spark, tables_dir, country_id, country)
    regions = _t(spark, tables_dir, "country_regions").dropDuplicates(["countryCode", "isoCode"])
    if code is None:
        regions = regions.where(F.lit(False))
    cond = F.col("countryCode") == F.lit(code)
    if name is not None:
        cond = cond & ((F.col("name") == name) | (F.col("isoCode") == name))
    r = regions.where(cond)
    return small_positions(r, [F.col("isoCode").asc()]).select(
        F.col("position").cast("int"), "countryCode", "isoCode", "name", "wikiDataId")


def find_places_in_region(spark: SparkSession, tables_dir: str, country_id: str | None = "US",
                          country: str | None = None, region: str | None = None, name: str | None = None,
                          prefix: str | None = None, min_population: int | None = None,
                          max_population: int | None = None, types: Sequence[str] = tuple(ALL_TYPES),
                          deleted: str = "NONE", as_of: datetime | None = None) -> DataFrame:
    """Places of one country and one of its regions (isoCode or exact name; by default the
    country's smallest isoCode)."""
    code = _country_code(spark, tables_dir, country_id, country)
    regions = _t(spark, tables_dir, "country_regions").where(F.col("countryCode") == F.lit(code))
    if region is None:
        row = regions.agg(F.min("isoCode")).first()
    else:
        row = regions.where((F.col("isoCode") == region) | (F.col("name") == region)) \
            .agg(F.min_by("isoCode", F.col("isoCode") != region)).first()
    iso = row[0] if row else None
    places = _t(spark, tables_dir, "places")
    if code is None or iso is None:
        places = places.where(F.lit(False))
    cond = ((F.col("countryCode") == F.lit(code)) & (F.col("regionCode") == F.lit(iso))
            & name_filter(name, prefix) & range_filter("population", min_population, max_population)
            & type_filter(list(types)) & deleted_filter(deleted, as_of))
    return _numbered(places.where(cond).select(*PLACE_COLUMNS), by_id())


def top_places_by_population(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    p = _t(spark, tables_dir, "places").where(F.col("population").isNotNull())
    return top_k(p, [F.col("population").desc(), F.col("id").asc()], k) \
        .select(F.col("position").cast("int"), "id", "name", "countryCode", "population")


def places_per_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live place counts by type and total population per (country, region).

    Places are aggregated first and only the per-region rows meet the regions table.
    """
    p = G.live(_t(spark, tables_dir, "places"))
    agg = p.groupBy("countryCode", "regionCode").agg(
        F.count(F.lit(1)).alias("n_places"), F.count_if(F.col("type") == "CITY").alias("n_cities"),
        F.count_if(F.col("type") == "ADM2").alias("n_districts"),
        F.count_if(F.col("type") == "ISLAND").alias("n_islands"),
        F.sum("population").cast("bigint").alias("population"))
    regions = _t(spark, tables_dir, "country_regions").groupBy("countryCode", "isoCode") \
        .agg(F.min("name").alias("region_name"))
    j = agg.join(regions, (agg.countryCode == regions.countryCode) & (agg.regionCode == regions.isoCode), "left")
    return j.select(agg.countryCode, agg.regionCode, "region_name", "n_places", "n_cities", "n_districts",
                    "n_islands", "population")


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.geocode(_t(spark, tables_dir, "address_book"))


def _large_cities(places: DataFrame, min_population: int = 1_000_000) -> DataFrame:
    return G.live(places).where((F.col("type") == "CITY") & (F.col("population") >= min_population))


def places_within_radius(spark: SparkSession, tables_dir: str, radius: float = 50.0, unit: str = "KM") -> DataFrame:
    """Every live place within the radius of each live city of at least a million people."""
    places = _t(spark, tables_dir, "places")
    o = _large_cities(places).select(F.col("id").alias("origin_id"), F.col("latitude").alias("o_lat"),
                                     F.col("longitude").alias("o_lon"))
    t = G.live(places).select(F.col("id").alias("place_id"), F.col("latitude").alias("t_lat"),
                              F.col("longitude").alias("t_lon"))
    pairs = G.radius_pairs(o, t, radius_km(radius, unit)).where(F.col("origin_id") != F.col("place_id"))
    return pairs.select("origin_id", "place_id", to_unit(F.col("distance_km"), unit).alias("distance"))


def resolve_place(spark: SparkSession, tables_dir: str, place_id: int | None = None,
                  address: str | None = None, name: str | None = None) -> DataFrame:
    """The one live place meant by an id, else by an address (the nearest place to it, of the given
    name if there is one), else by an exact name (the one with the most people, then the lowest
    id). No row if there is none."""
    places = G.live(_t(spark, tables_dir, "places"))
    if address is not None and name is not None:
        places = places.where(F.col("name") == name)
    if place_id is not None:
        found = places.where(F.col("id") == place_id)
    elif address is not None:
        same = F.lower(squeeze_ws(F.col("address"))) == F.lower(squeeze_ws(F.lit(address)))
        found = places.join(_nearest_places(G.geocode(_t(spark, tables_dir, "address_book").where(same)), places)
                            .select(F.col("place_id").alias("id")), "id", "left_semi")
    elif name is not None:
        found = places.where(F.col("name") == name)
    else:
        raise ValueError("name a place by id, address or name")
    return found.select(*PLACE_COLUMNS).orderBy(*by_population()).limit(1)


def resolve_references(spark: SparkSession, tables_dir: str, references: DataFrame) -> DataFrame:
    """The place that each reference means, for any mix of kinds in one table.

    ``references`` has kind and reference. An ``id`` means that place, deleted or not; a ``name`` the
    live place with the lowest id of exactly that name; an ``address`` the live place nearest to its
    stored coordinates. Adds anchor_id, o_lat and o_lon; all three are NULL if nothing is meant.
    """
    places = _t(spark, tables_dir, "places")
    wanted = durable(references.select("kind", "reference").distinct())
    of = lambda kind: wanted.where(F.col("kind") == kind)
    ids = of("id").select("kind", "reference", F.col("reference").try_cast("bigint").alias("anchor_id"))
    names = of("name").join(G.live(places).select(F.col("name").alias("reference"), "id"), "reference") \
        .groupBy("kind", "reference").agg(F.min("id").alias("anchor_id"))
    asked = of("address").withColumn("address", F.lower(squeeze_ws(F.col("reference"))))
    known = geocode_addresses(spark, tables_dir).join(asked.select("address").distinct(), "address", "left_semi")
    addresses = asked.join(_nearest_places(known, G.live(places)), "address") \
        .select("kind", "reference", F.col("place_id").alias("anchor_id"))
    meant = ids.unionByName(names).unionByName(addresses).join(
        places.select(F.col("id").alias("anchor_id"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon")),
        "anchor_id")
    return references.join(meant, ["kind", "reference"], "left")


def places_near_references(spark: SparkSession, tables_dir: str, references: DataFrame, radius: float = 100.0,
                           unit: str = "KM", k: int = 10, **filters) -> DataFrame:
    """The k nearest places around every reference (see ``resolve_references``), and how many there are.

    The search runs once per place, however many references mean it. ``filters`` are those of
    ``search_places``; by default every live place passes. References without a place or without
    another one within the radius give no row.
    """
    meant = durable(resolve_references(spark, tables_dir, references).where(F.col("anchor_id").isNotNull()))
    anchors = meant.select("anchor_id", "o_lat", "o_lon").distinct()
    return meant.select("kind", "reference", "anchor_id").join(
        _nearest_around(spark, tables_dir, anchors, radius_km(radius, unit), k, {**ANY_PLACE, **filters}), "anchor_id") \
        .select("kind", "reference", "position", "anchor_id", "place_id", "name", "distance_km", "total_count")


def distances_between_references(spark: SparkSession, tables_dir: str, pairs: DataFrame, unit: str = "KM") -> DataFrame:
    """Distance between the two places of every pair of references.

    ``pairs`` has from_kind, from_reference, to_kind and to_reference (see ``resolve_references``).
    Adds from_id, to_id and distance; an end without a place has no id and leaves distance NULL.
    """
    ends = [pairs.select(F.col(f"{end}_kind").alias("kind"), F.col(f"{end}_reference").alias("reference"))
            for end in ("from", "to")]
    places = durable(resolve_references(spark, tables_dir, ends[0].unionByName(ends[1]).distinct()))
    for end in ("from", "to"):
        pairs = pairs.join(places.select(
            F.col("kind").alias(f"{end}_kind"), F.col("reference").alias(f"{end}_reference"),
            F.col("anchor_id").alias(f"{end}_id"), F.col("o_lat").alias(f"{end}_lat"), F.col("o_lon").alias(f"{end}_lon")),
            [f"{end}_kind", f"{end}_reference"], "left")
    km = haversine_km(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon"))
    return pairs.withColumn("distance", to_unit(km, unit)).drop("from_lat", "from_lon", "to_lat", "to_lon")


def search_around_addresses(spark: SparkSession, tables_dir: str, radius: float = 100.0, unit: str = "MI",
                            sort: str = "population", offset: int = 0, limit: int = 10,
                            columns: Sequence[str] = tuple(PLACE_COLUMNS), **filters) -> DataFrame:
    """One page of the place search around every stored address, with the total number of matches.

    ``sort`` is population (largest first, NULL last), distance or name, then the id. ``filters``
    are those of ``search_places``; by default every live place passes. Addresses without
    coordinates or matches give no row.
    """
    addresses = geocode_addresses(spark, tables_dir).where(F.col("latitude").isNotNull()).select(
        F.col("address").alias("key"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    found = search_places(spark, tables_dir, **{**ANY_PLACE, **filters})
    values = {"population": -F.col("population"), "distance": F.lit(0), "name": F.col("_place")}
    ranked = positions(found, [F.col("name").asc(), F.col("id").asc()], "_place") if sort == "name" else found
    ranked = ranked.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), values[sort].alias("value"))
    page = first_around(addresses, ranked, radius_km(radius, unit), offset + limit, by_distance=sort == "distance") \
        .where(F.col("position") > offset)
    return page.join(found, "id").select(
        F.col("key").alias("address"), F.col("position").cast("bigint"), *columns,
        to_unit(F.col("distance_km"), unit).alias("distance"), "total_count")


def _nearest_around(spark: SparkSession, tables_dir: str, anchors: DataFrame, km: float, k: int,
                    filters: dict) -> DataFrame:
    """The k nearest other places around each anchor that pass the search, and the number within reach."""
    found = search_places(spark, tables_dir, **filters)
    top = first_around(anchors.select(F.col("anchor_id").alias("key"), F.col("o_lat").alias("lat"), F.col("o_lon").alias("lon")),
                       found.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.lit(0).alias("value")),
                       km, k, others=True)
    return top.join(found.select("id", "name", "population"), "id").select(
        F.col("key").alias("anchor_id"), F.col("position").cast("int"), F.col("id").alias("place_id"), "name", "population",
        "distance_km", "total_count")


def find_places_near(spark: SparkSession, tables_dir: str, radius: float = 100.0, unit: str = "KM", k: int = 10,
                     anchor: dict | None = None, **filters) -> DataFrame:
    """The k nearest places within the radius of an anchor, and how many there are in all.

    ``anchor`` names a place as in ``resolve_place``; without it every large live city is one.
    ``filters`` are those of ``search_places``; by default cities of at least 50,000 people pass.
    """
    filters = {"types": ["CITY"], "prefix": None, "min_population": 50000, "include_countries": None,
               "exclude_countries": None, **filters}
    anchors = resolve_place(spark, tables_dir, **anchor) if anchor else _large_cities(_t(spark, tables_dir, "places"))
    anchors = anchors.select(F.col("id").alias("anchor_id"), F.col("latitude").alias("o_lat"),
                             F.col("longitude").alias("o_lon"))
    return _nearest_around(spark, tables_dir, anchors, radius_km(radius, unit), k, filters)


def _nearest_places(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place of every address that has coordinates."""
    located = addresses.where(F.col("latitude").isNotNull()).select(
        "address", F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"))
    return G.nearest(located, places.select(F.col("id").alias("place_id"), F.col("latitude").alias("t_lat"),
                                            F.col("longitude").alias("t_lon")), "address", "place_id")


def resolve_places(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Each geocoded address anchored to its nearest live place (optionally of one name)."""
    addresses = geocode_addresses(spark, tables_dir)
    cands = G.live(_t(spark, tables_dir, "places"))
    if name is not None:
        cands = cands.where(F.col("name") == name)
    best = _nearest_places(addresses, cands)
    names = _t(spark, tables_dir, "places").select(F.col("id").alias("place_id"), "name")
    out = addresses.where(F.col("latitude").isNotNull()).select("address").join(best, "address", "left")
    return out.join(names, "place_id", "left").select("address", "place_id", "name", "distance_km")


def place_distances(spark: SparkSession, tables_dir: str, ends: tuple[dict, dict] | None = None) -> DataFrame:
    """Distance between two places named as in ``resolve_place``; without ``ends``, between each
    island and the place with the next id. NULL if the second place is missing."""
    places = _t(spark, tables_dir, "places")
    pairs = places.where(F.col("type") == "ISLAND").select(F.col("id").alias("from_id"),
                                                           (F.col("id") + 1).alias("to_id"))
    if ends:
        start, end = (resolve_place(spark, tables_dir, **e).select(F.lit(1).alias("_one"), F.col("id").alias(c))
                      for e, c in zip(ends, ("from_id", "to_id")))
        pairs = start.join(end, "_one", "left").drop("_one")
    a = places.select(F.col("id").alias("from_id"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = places.select(F.col("id").alias("to_id"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    j = pairs.join(a, "from_id", "left").join(b, "to_id", "left")
    km = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return j.select("from_id", "to_id", km.alias("distance_km"), (km / KM_PER_MILE).alias("distance_mi"))


# Fields of one place in a stored search response, as the place service returns them.
PLACE_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("wikiDataId", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("countryCode", T.StringType()),
    T.StructField("regionCode", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("population", T.LongType())])


def flatten_place_pages(pages: DataFrame, body_col: str = "body", keep: Sequence[str] = ("request",)) -> DataFrame:
    """Stored place-search responses (one JSON body per page) as one row per returned place,
    with the total the service reported; failed pages keep one row with ``ok = false``."""
    return flatten_json_pages(pages, PLACE_ITEM_SCHEMA, body_col, keep)


def places_mirror_sync(spark: SparkSession, tables_dir: str, mirror_dir: str) -> DataFrame:
    """Bring the local copy of the gazetteer under ``mirror_dir`` up to date with the places that are not
    deleted. One row per changed place: id, change (insert, update, delete) and the columns that changed."""
    places = read_table(spark, tables_dir, "places")
    return sync_mirror(places.where(F.col("deleted_at").isNull()).drop("deleted_at"), mirror_dir, "id")
