import math
import random

import pytest
from bramble.plans import places as P
from bramble.plans import places_sql as Q
from tests.oracle import assert_same

CASES = [
    (P.country_lookup, Q.COUNTRY_LOOKUP_SQL),
    (P.resolve_countries, Q.RESOLVE_COUNTRIES_SQL),
    (P.find_countries, Q.FIND_COUNTRIES_SQL),
    (P.find_places, Q.FIND_PLACES_SQL),
    (P.find_cities, Q.FIND_CITIES_SQL),
    (P.find_districts, Q.FIND_DISTRICTS_SQL),
    (P.find_islands, Q.FIND_ISLANDS_SQL),
    (P.place_search_page, Q.PLACE_SEARCH_PAGE_SQL),
    (P.find_regions, Q.FIND_REGIONS_SQL),
    (P.find_places_in_region, Q.FIND_PLACES_IN_REGION_SQL),
    (P.top_places_by_population, Q.TOP_PLACES_BY_POPULATION_SQL),
    (P.places_per_region_summary, Q.PLACES_PER_REGION_SUMMARY_SQL),
    (P.geocode_addresses, Q.GEOCODE_ADDRESSES_SQL),
    (P.places_within_radius, Q.PLACES_WITHIN_RADIUS_SQL),
    (P.find_places_near, Q.FIND_PLACES_NEAR_SQL),
    (P.resolve_places, Q.RESOLVE_PLACES_SQL),
    (P.place_distances, Q.PLACE_DISTANCES_SQL),
    (P.search_around_addresses, Q.SEARCH_AROUND_ADDRESSES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d, tol=1e-7)


def test_known_terms(spark, sf0001):
    got = {r["term"]: r["code2"] for r in P.resolve_countries(spark, sf0001).collect()}
    assert got["Canada"] == "CA" and got["United Stat"] == "US" and got["canada"] == "CA"
    assert "Atlantis" not in got


def test_empty_page_keeps_total(spark, sf0001):
    page = P.place_search_page(spark, sf0001, offset=10_000, limit=10).collect()
    assert len(page) == 1 and page[0]["id"] is None and page[0]["total_count"] >= 0


def test_pages_cover_result(spark, sf0001):
    full = P.find_places(spark, sf0001, prefix=None, min_population=None, include_countries=None,
                         exclude_countries=None)
    n = full.count()
    ids = []
    for off in range(0, n, 50):
        ids += [r["id"] for r in P.place_search_page(spark, sf0001, offset=off, limit=50, prefix=None,
                                                     min_population=None, include_countries=None,
                                                     exclude_countries=None).collect()]
    assert sorted(ids) == sorted(r["id"] for r in full.collect())


NO_FILTERS = {"prefix": None, "min_population": None, "include_countries": None, "exclude_countries": None}


def _live_places(spark, folder):
    p = spark.read.parquet(f"{folder}/places.parquet").where("deleted_at is null").toPandas()
    return p


def test_pages_around_addresses_give_every_match_once(spark, sf0001):
    search = lambda **page: [(r["address"], r["position"], r["id"]) for r in P.search_around_addresses(
        spark, sf0001, radius=400, unit="KM", sort="name", columns=["id"], **page).collect()]
    pages = search(limit=2) + search(offset=2, limit=3) + search(offset=5, limit=1000)
    assert len(pages) > 10 and sorted(pages) == sorted(search(limit=1005))


def test_address_limited_to_a_name(spark, sf0001):
    address = P.resolve_places(spark, sf0001).where("place_id is not null").first()["address"]
    name = _live_places(spark, sf0001).iloc[7]["name"]
    assert P.resolve_place(spark, sf0001, address=address, name=name).first()["name"] == name
