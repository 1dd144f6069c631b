"""DuckDB statements that state what the gazetteer jobs return, by brute force over all rows."""

from __future__ import annotations

_R = "6371.0088"


def _hav(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    # the first term makes the distance NULL if a coordinate is
    return (f"(0 * ({a_lat} + {b_lat}) + 2 * {_R} * asin(least(1.0, sqrt(pow(sin((radians({b_lat}) - radians({a_lat})) / 2), 2) + "
            f"cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin((radians({b_lon}) - radians({a_lon})) / 2), 2)))))")


def _resolve(terms: list[str]) -> str:
    values = ", ".join(f"({i}, '{t.replace(chr(39), chr(39) * 2)}')" for i, t in enumerate(terms))
    return f"""
terms(term_index, term) AS (VALUES {values}),
hits AS (
  SELECT t.term_index, t.term, c.code2, c.position,
         CASE WHEN lower(c.code2) = lower(t.term) THEN 1 WHEN lower(c.name) = lower(t.term) THEN 2
              WHEN starts_with(lower(c.name), lower(t.term)) THEN 3 WHEN contains(lower(c.name), lower(t.term)) THEN 4
         END AS tier
  FROM terms t, countries c
),
resolved AS (
  SELECT term_index, term, arg_min(code2, tier * 1000000 + position) AS code2, CAST(min(tier) AS INTEGER) AS tier
  FROM hits WHERE tier IS NOT NULL GROUP BY term_index, term
)"""


COUNTRY_LOOKUP_SQL = "SELECT position, lower(name) AS name_lower, code2, code3 FROM countries"

RESOLVE_COUNTRIES_SQL = f"""WITH {_resolve(['Canada', 'United Stat', 'gb', 'land', 'Atlantis', 'canada'])}
SELECT CAST(term_index AS INTEGER) AS term_index, term, code2, tier FROM resolved"""

FIND_COUNTRIES_SQL = """
SELECT position, code2, code3, name, wikiDataId, currencyCodes FROM countries
WHERE list_contains(currencyCodes, 'EUR') AND starts_with(lower(name), 's')"""

_COLS = "id, wikiDataId, type, name, countryCode, regionCode, latitude, longitude, population"


def _search(where: str, order: str, include=("US", "Canada"), exclude=("Mexico",)) -> str:
    """A numbered search; country lists resolve by id first, else as name terms."""
    parts = []
    conds = [where]
    for label, terms in (("inc", include), ("exc", exclude)):
        if not terms:
            continue
        parts.append(_resolve(list(terms)).replace("terms(", f"{label}_terms(").replace("FROM terms t", f"FROM {label}_terms t")
                     .replace("hits AS", f"{label}_hits AS").replace("FROM hits", f"FROM {label}_hits")
                     .replace("resolved AS", f"{label}_resolved AS"))
        values = ", ".join(f"'{t}'" for t in terms)
        parts.append(f"""{label}_codes AS (
  SELECT code2 FROM countries WHERE wikiDataId IN ({values})
  UNION SELECT r.code2 FROM {label}_resolved r
  WHERE r.term NOT IN (SELECT wikiDataId FROM countries)
)""")
        if label == "inc":
            conds.append("countryCode IN (SELECT code2 FROM inc_codes)")
        else:
            conds.append("countryCode NOT IN (SELECT code2 FROM exc_codes)")
    with_ = ("WITH " + ",\n".join(p.strip().lstrip(",") for p in parts) + "\n") if parts else ""
    return f"""{with_}SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position, {_COLS}
FROM places WHERE {' AND '.join(conds)}"""


_BY_POP = "population DESC NULLS LAST, id"

FIND_PLACES_SQL = _search(
    "type IN ('CITY', 'ADM2', 'ISLAND') AND starts_with(lower(name), 'san') AND population >= 10000 "
    "AND deleted_at IS NULL", _BY_POP)

FIND_CITIES_SQL = _search(
    "type = 'CITY' AND starts_with(lower(name), 'san') AND population >= 10000 AND deleted_at IS NULL", "id")

FIND_DISTRICTS_SQL = _search("type = 'ADM2' AND population >= 0 AND deleted_at IS NULL", "id")

FIND_ISLANDS_SQL = _search("type = 'ISLAND' AND deleted_at IS NULL", _BY_POP, include=(), exclude=())

PLACE_SEARCH_PAGE_SQL = f"""
WITH found AS ({FIND_PLACES_SQL}),
total AS (SELECT count(*) AS total_count FROM found),
page AS (SELECT * FROM found WHERE position BETWEEN 21 AND 30)
SELECT page.position, page.id, page.wikiDataId, page.type, page.name, page.countryCode, page.regionCode,
       page.latitude, page.longitude, page.population, total.total_count
FROM total LEFT JOIN page ON true"""

FIND_REGIONS_SQL = f"""WITH {_resolve(['United Kingdom'])},
r AS (SELECT DISTINCT ON (countryCode, isoCode) * FROM country_regions)
SELECT CAST(row_number() OVER (ORDER BY isoCode) AS INTEGER) AS position, countryCode, isoCode, name, wikiDataId
FROM r WHERE countryCode = (SELECT code2 FROM resolved)"""

FIND_PLACES_IN_REGION_SQL = f"""
WITH c AS (SELECT code2 FROM countries WHERE code2 = 'US' OR wikiDataId = 'US' ORDER BY position LIMIT 1),
r AS (SELECT min(isoCode) AS iso FROM country_regions WHERE countryCode = (SELECT code2 FROM c))
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, {_COLS}
FROM places
WHERE countryCode = (SELECT code2 FROM c) AND regionCode = (SELECT iso FROM r)
  AND type IN ('CITY', 'ADM2', 'ISLAND') AND deleted_at IS NULL"""

TOP_PLACES_BY_POPULATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY population DESC, id) AS INTEGER) AS position, id, name, countryCode, population
FROM places WHERE population IS NOT NULL QUALIFY position <= 10"""

PLACES_PER_REGION_SUMMARY_SQL = """
WITH p AS (SELECT countryCode, regionCode, count(*) AS n_places,
                  count(*) FILTER (WHERE type = 'CITY') AS n_cities, count(*) FILTER (WHERE type = 'ADM2') AS n_districts,
                  count(*) FILTER (WHERE type = 'ISLAND') AS n_islands, CAST(sum(population) AS BIGINT) AS population
           FROM places WHERE deleted_at IS NULL GROUP BY ALL),
r AS (SELECT countryCode, isoCode, min(name) AS region_name FROM country_regions GROUP BY ALL)
SELECT p.countryCode, p.regionCode, r.region_name, p.n_places, p.n_cities, p.n_districts, p.n_islands, p.population
FROM p LEFT JOIN r ON r.countryCode = p.countryCode AND r.isoCode = p.regionCode"""

_GEOCODE = r"""
a AS (SELECT lower(regexp_replace(regexp_replace(address, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                                  '[ \t\n\r\f\x0B]+', ' ', 'g')) AS address, latitude, longitude FROM address_book),
g AS (SELECT address,
             count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS n,
             min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat,
             min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon
      FROM a GROUP BY address),
geo AS (SELECT address, CASE WHEN n = 1 THEN lat END AS latitude, CASE WHEN n = 1 THEN lon END AS longitude,
               n > 1 AS conflict FROM g)"""


def _signed(c: str) -> str:
    return (f"CASE WHEN round({c}, 4) < 0 THEN '-' ELSE '%2B' END || printf('%.4f', abs(round({c}, 4)))")


GEOCODE_ADDRESSES_SQL = f"""WITH {_GEOCODE}
SELECT address, latitude, longitude, conflict,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {_signed('latitude')} || {_signed('longitude')} END
         AS location
FROM geo"""

PLACES_WITHIN_RADIUS_SQL = f"""
WITH o AS (SELECT id, latitude, longitude FROM places WHERE type = 'CITY' AND deleted_at IS NULL AND population >= 1000000),
t AS (SELECT id, latitude, longitude FROM places WHERE deleted_at IS NULL),
d AS (SELECT o.id AS origin_id, t.id AS place_id, {_hav('o.latitude', 'o.longitude', 't.latitude', 't.longitude')} AS distance
      FROM o, t WHERE o.id <> t.id)
SELECT * FROM d WHERE distance <= 50"""

FIND_PLACES_NEAR_SQL = f"""
WITH a AS (SELECT id, latitude, longitude FROM places WHERE type = 'CITY' AND deleted_at IS NULL AND population >= 1000000),
c AS (SELECT id, name, population, latitude, longitude FROM places
      WHERE type = 'CITY' AND deleted_at IS NULL AND population >= 50000),
d AS (SELECT a.id AS anchor_id, c.id AS place_id, c.name, c.population,
             {_hav('a.latitude', 'a.longitude', 'c.latitude', 'c.longitude')} AS distance_km
      FROM a, c WHERE a.id <> c.id),
w AS (SELECT * FROM d WHERE distance_km <= 100),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY distance_km, place_id) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY anchor_id) AS total_count FROM w)
SELECT anchor_id, position, place_id, name, population, distance_km, total_count FROM r WHERE position <= 10"""

RESOLVE_PLACES_SQL = f"""WITH {_GEOCODE},
req AS (SELECT address, latitude, longitude FROM geo WHERE latitude IS NOT NULL),
c AS (SELECT id, name, latitude, longitude FROM places WHERE deleted_at IS NULL),
d AS (SELECT req.address, c.id, c.name, {_hav('req.latitude', 'req.longitude', 'c.latitude', 'c.longitude')} AS dist
      FROM req, c),
b AS (SELECT address, arg_min(id, (dist, id)) AS place_id, min(dist) AS distance_km FROM d GROUP BY address)
SELECT req.address, b.place_id, p.name, b.distance_km
FROM req LEFT JOIN b USING (address) LEFT JOIN places p ON p.id = b.place_id"""

PLACE_DISTANCES_SQL = f"""
SELECT i.id AS from_id, i.id + 1 AS to_id,
       {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
       {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} / 1.609344 AS distance_mi
FROM places i LEFT JOIN places a ON a.id = i.id LEFT JOIN places b ON b.id = i.id + 1
WHERE i.type = 'ISLAND'"""

SEARCH_AROUND_ADDRESSES_SQL = f"""WITH {_GEOCODE},
d AS (SELECT geo.address, p.*, {_hav('geo.latitude', 'geo.longitude', 'p.latitude', 'p.longitude')} / 1.609344 AS distance
      FROM geo, places p WHERE geo.latitude IS NOT NULL AND p.deleted_at IS NULL AND p.type IN ('CITY', 'ADM2', 'ISLAND')),
r AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY population DESC NULLS LAST, id) AS position,
             count(*) OVER (PARTITION BY address) AS total_count FROM d WHERE distance <= 100)
SELECT address, position, id, wikiDataId, type, name, countryCode, regionCode, latitude, longitude, population, distance,
       total_count
FROM r WHERE position <= 10"""
