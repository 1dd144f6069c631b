"""DuckDB statements that state what the survey jobs return, written independently of Spark.

They read the raw ``survey_responses`` table; ``SURVEY_CLEAN_SQL`` restates the cleaner as
CASE expressions so every panel statement can start from it.
"""

from __future__ import annotations

from bramble.operators.cleaning import (ANSWER_COLUMNS, COMPANY_SIZES, MISSING_TOKENS,
                                        RAW_SURVEY_COLUMNS, REGION_COUNTRIES)


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_WS = r"[ \t\n\r\f\x0B]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_RAW_SELECT = ",\n  ".join(
    f'CASE WHEN "{c}" IN ({_q(MISSING_TOKENS)}) THEN NULL ELSE "{c}" END AS "{c}"'
    for c in RAW_SURVEY_COLUMNS)

# The export with missing-value tokens as NULL.
SURVEY_READ_RAW_SQL = f"SELECT\n  {_RAW_SELECT}\nFROM survey_responses"


def _answer(c: str) -> str:
    s = _strip(f'"{c}"')
    return (f"CASE WHEN lower({s}) IN ('yes', 'y') THEN 'Yes' "
            f"WHEN lower({s}) IN ('no', 'n') THEN 'No' "
            f"WHEN lower({s}) IN ('don''t know', 'dont know', 'dk', 'not sure', 'notsure') THEN 'Don''t know' "
            f"WHEN {s} IS NULL OR lower({s}) IN ('unknown', '') THEN 'Unknown' "
            f"ELSE {s} END")


_REGION_CASE = "CASE WHEN _c IS NULL OR _c = '' THEN 'Unknown' " + " ".join(
    f"WHEN _c IN ({_q(names)}) THEN '{region}'" for region, names in REGION_COUNTRIES.items()
) + " ELSE 'Other / Unknown' END"

_WORD = r"[^\p{L}\p{N}_]"
_GENDER_CASE = (
    "CASE WHEN _g IS NULL OR _g = '' THEN 'Prefer not to say / Unknown' "
    f"WHEN regexp_matches(_g, '(^|{_WORD})(male|man|m)({_WORD}|$)') AND NOT contains(_g, 'female') THEN 'Male' "
    f"WHEN regexp_matches(_g, '(^|{_WORD})(female|woman|f)({_WORD}|$)') THEN 'Female' "
    "WHEN contains(_g, 'non') OR contains(_g, 'nb') OR contains(_g, 'enby') OR contains(_g, 'genderqueer') "
    "OR contains(_g, 'trans') OR contains(_g, 'queer') OR contains(_g, 'fluid') OR contains(_g, 'agender') "
    "THEN 'Non-binary / Other' "
    "WHEN _g IN ('make', 'mail', 'mal') THEN 'Male' "
    "ELSE 'Non-binary / Other' END")

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_ANSWER = {c: f"{_answer(c)} AS {c}" for c in ANSWER_COLUMNS}

# The 19-column dashboard table.
SURVEY_CLEAN_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
prep AS (
  SELECT *,
    {_strip('"Timestamp"')} AS _ts,
    {_strip('"Age"')} AS _age_s,
    lower({_strip('"Gender"')}) AS _g,
    lower({_strip('"Country"')}) AS _c
  FROM raw
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(_ts, '{_TS}') THEN year(try_strptime(_ts, '%Y-%m-%d %H:%M:%S')) END AS _year,
    CASE WHEN regexp_matches(_age_s, '{_DECIMAL}') THEN TRY_CAST(_age_s AS DOUBLE) END AS _age_any
  FROM prep
)
SELECT
    CAST(_year AS INTEGER) AS year,
    CASE WHEN isfinite(_age_any) AND _age_any BETWEEN 13 AND 80 THEN _age_any END AS age,
    CASE WHEN NOT (isfinite(_age_any) AND _age_any BETWEEN 13 AND 80) OR _age_any IS NULL THEN NULL
         WHEN _age_any < 20 THEN '<20' WHEN _age_any < 30 THEN '20–29' WHEN _age_any < 40 THEN '30–39'
         WHEN _age_any < 50 THEN '40–49' WHEN _age_any < 100 THEN '50+' END AS age_bin,
    {_GENDER_CASE} AS gender,
    "Country" AS country,
    {_REGION_CASE} AS region,
    state,
    CASE WHEN no_employees IN ({_q(COMPANY_SIZES)}) THEN no_employees ELSE 'Unknown' END AS company_size,
    {_ANSWER["benefits"]},
    {_ANSWER["treatment"]},
    work_interfere,
    {_ANSWER["remote_work"]},
    {_ANSWER["family_history"]},
    {_ANSWER["self_employed"]},
    {_ANSWER["tech_company"]},
    {_ANSWER["care_options"]},
    {_ANSWER["wellness_program"]},
    {_ANSWER["seek_help"]},
    {_ANSWER["anonymity"]}
FROM typed
"""


def _from_clean(body: str) -> str:
    return f"WITH clean AS ({SURVEY_CLEAN_SQL})\n{body}"


SURVEY_GENDER_MAP_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
g AS (SELECT "Gender" AS gender_raw, count(*) AS n FROM raw GROUP BY 1),
t AS (SELECT gender_raw, n, lower({_strip('gender_raw')}) AS _g FROM g)
SELECT gender_raw, {_GENDER_CASE} AS gender, n FROM t
"""

SURVEY_COUNTRY_REGIONS_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
g AS (SELECT "Country" AS country, count(*) AS n FROM raw GROUP BY 1),
t AS (SELECT country, n, lower({_strip('country')}) AS _c FROM g)
SELECT country, {_REGION_CASE} AS region,
       CASE WHEN _c IN ('united states', 'usa', 'us', 'canada') THEN 'North America' ELSE 'Other' END AS flag_region,
       n
FROM t
"""

SURVEY_PROFILE_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
agg AS (SELECT count(*) AS n_rows, {", ".join(f'count("{c}") AS "{c}"' for c in RAW_SURVEY_COLUMNS)} FROM raw),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i + 1})" for i, c in enumerate(RAW_SURVEY_COLUMNS))}) v(column_name, position))
SELECT cols.column_name, CAST(cols.position AS INTEGER) AS position, 'string' AS data_type,
       CAST(CASE cols.column_name {" ".join(f"WHEN '{c}' THEN agg.\"{c}\"" for c in RAW_SURVEY_COLUMNS)} END AS BIGINT) AS non_null,
       agg.n_rows, CAST({len(RAW_SURVEY_COLUMNS)} AS INTEGER) AS n_columns
FROM cols, agg
"""

SURVEY_MISSING_RATES_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
agg AS (SELECT count(*) AS n, {", ".join(f'count(*) - count("{c}") AS "{c}"' for c in RAW_SURVEY_COLUMNS)} FROM raw),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i + 1})" for i, c in enumerate(RAW_SURVEY_COLUMNS))}) v(column_name, ord)),
r AS (
  SELECT column_name, ord,
         100.0::DOUBLE * CASE column_name {" ".join(f"WHEN '{c}' THEN agg.\"{c}\"" for c in RAW_SURVEY_COLUMNS)} END / n AS raw_pct
  FROM cols, agg
)
SELECT CAST(row_number() OVER (ORDER BY raw_pct DESC, ord) AS INTEGER) AS position, column_name,
       round_even(raw_pct, 2) AS missing_pct
FROM r QUALIFY position <= 20
"""

_TOP_COLS = RAW_SURVEY_COLUMNS[:10]
SURVEY_TOP_VALUES_SQL = f"""
WITH raw AS ({SURVEY_READ_RAW_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce(\"{c}\", '<missing>') AS value FROM raw" for c in _TOP_COLS)}),
counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY 1, 2)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank,
       value, count
FROM counts QUALIFY rank <= 10
"""

SURVEY_FACET_FILTER_SQL = _from_clean(
    "SELECT * FROM clean WHERE year = 2014 AND age_bin IN ('<20', '20–29', '30–39', '40–49', '50+')")

SURVEY_LINKED_FILTER_SQL = _from_clean("SELECT * FROM clean WHERE age_bin = '30–39' AND region = 'Europe'")

SURVEY_KPIS_SQL = _from_clean("""
SELECT count(*) AS n,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(treatment = 'Yes') / count(*) END AS treatment_rate,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(benefits = 'Yes') / count(*) END AS benefits_rate,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(family_history = 'Yes') / count(*) END AS family_history_rate
FROM clean""")

TREATMENT_RATE_BY_AGE_GENDER_SQL = _from_clean("""
SELECT coalesce(age_bin, '<missing>') AS age_bin, coalesce(gender, '<missing>') AS gender, count(*) AS n,
       CAST(count_if(treatment = 'Yes') AS BIGINT) AS treat_yes,
       100.0::DOUBLE * count_if(treatment = 'Yes') / count(*) AS rate
FROM clean GROUP BY 1, 2""")

BENEFITS_SHARES_SQL = _from_clean("""
, c AS (SELECT coalesce(benefits, '<missing>') AS benefits, count(*) AS count FROM clean GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY
         CASE benefits WHEN 'Yes' THEN 1 WHEN 'No' THEN 2 WHEN 'Don''t know' THEN 3 WHEN 'Not sure' THEN 4
                       WHEN '<missing>' THEN 5 ELSE 6 END, benefits) AS INTEGER) AS position,
       benefits, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM c""")

REMOTE_WORK_SHARES_SQL = _from_clean("""
, c AS (SELECT coalesce(remote_work, '<missing>') AS remote_work, count(*) AS count FROM clean GROUP BY 1)
SELECT remote_work, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct FROM c""")

INTERFERENCE_AMONG_TREATED_SQL = _from_clean("""
, c AS (SELECT coalesce(work_interfere, '<missing>') AS work_interfere, count(*) AS count
        FROM clean WHERE treatment = 'Yes' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY
         CASE work_interfere WHEN 'Never' THEN 1 WHEN 'Rarely' THEN 2 WHEN 'Sometimes' THEN 3 WHEN 'Often' THEN 4
                             WHEN 'Don''t know' THEN 5 WHEN '<missing>' THEN 6 ELSE 7 END,
         work_interfere) AS INTEGER) AS position,
       work_interfere, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM c""")

YES_SHARE_BY_GENDER_SQL = _from_clean("""
, long AS (
  SELECT coalesce(gender, '<missing>') AS gender, 'Benefits available' AS metric, count_if(benefits = 'Yes') AS count
  FROM clean GROUP BY 1
  UNION ALL
  SELECT coalesce(gender, '<missing>'), 'Encourages help-seeking', count_if(seek_help = 'Yes') FROM clean GROUP BY 1
)
SELECT gender, metric, CAST(count AS BIGINT) AS count, 100.0::DOUBLE * count / sum(count) OVER (PARTITION BY metric) AS rate
FROM long WHERE count > 0""")

DEMOGRAPHIC_HIERARCHY_COUNTS_SQL = _from_clean("""
, c AS (SELECT coalesce(gender, '<missing>') AS gender, coalesce(age_bin, '<missing>') AS age_bin FROM clean)
SELECT 0 AS level, NULL::VARCHAR AS gender, NULL::VARCHAR AS age_bin, count(*) AS count FROM c
UNION ALL SELECT 1, gender, NULL, count(*) FROM c GROUP BY gender
UNION ALL SELECT 2, gender, age_bin, count(*) FROM c GROUP BY gender, age_bin""")

AGE_BOX_STATS_SQL = _from_clean("""
, b AS (SELECT coalesce(gender, '<missing>') AS gender, age FROM clean WHERE age IS NOT NULL),
q AS (
  SELECT gender, count(*) AS n, min(age) AS min_age, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
         quantile_cont(age, 0.75) AS q3, max(age) AS max_age
  FROM b GROUP BY gender
)
SELECT q.gender, q.n, q.min_age, q.q1, q.median, q.q3, q.max_age,
       min(b.age) FILTER (WHERE b.age >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(b.age) FILTER (WHERE b.age <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count_if(b.age < q.q1 - 1.5 * (q.q3 - q.q1) OR b.age > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN b USING (gender)
GROUP BY q.gender, q.n, q.min_age, q.q1, q.median, q.q3, q.max_age""")

SUPPORT_RATES_BY_REGION_SQL = _from_clean("""
SELECT coalesce(region, '<missing>') AS region, count(*) AS n,
       100.0::DOUBLE * count_if(benefits = 'Yes') / count(*) AS benefits_yes,
       100.0::DOUBLE * count_if(seek_help = 'Yes') / count(*) AS seek_yes,
       100.0::DOUBLE * count_if(treatment = 'Yes') / count(*) AS treatment_yes
FROM clean GROUP BY 1""")

REGION_SUPPORT_MATRIX_SQL = _from_clean("""
, r AS (
  SELECT coalesce(region, '<missing>') AS region,
       100.0::DOUBLE * count_if(benefits = 'Yes') / count(*) AS b,
       100.0::DOUBLE * count_if(seek_help = 'Yes') / count(*) AS s,
       100.0::DOUBLE * count_if(anonymity = 'Yes') / count(*) AS a
  FROM clean GROUP BY 1
)
SELECT region, 'Benefits' AS metric, b AS rate FROM r
UNION ALL SELECT region, 'Seek help', s FROM r
UNION ALL SELECT region, 'Anonymity', a FROM r""")

BENEFITS_TREATMENT_COUNTS_SQL = _from_clean("""
SELECT coalesce(benefits, '<missing>') AS benefits, coalesce(treatment, '<missing>') AS treatment, count(*) AS count
FROM clean GROUP BY 1, 2""")

COUNTRY_TREATMENT_RATES_SQL = _from_clean("""
SELECT coalesce(country, '<missing>') AS country, count(*) AS n,
       100.0::DOUBLE * count_if(treatment = 'Yes') / count(*) AS treatment_rate
FROM clean GROUP BY 1""")

TOP_COUNTRIES_BY_RESPONDENTS_SQL = _from_clean("""
, c AS (SELECT coalesce(country, '<missing>') AS country, count(*) AS n,
               100.0::DOUBLE * count_if(treatment = 'Yes') / count(*) AS treatment_rate
        FROM clean GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS position, country, n, treatment_rate
FROM c QUALIFY position <= 12""")

_RANGE_KEY = ("CASE WHEN starts_with(value, '<') THEN -1e308 "
              "WHEN regexp_extract(value, '^\\s*([0-9]+(\\.[0-9]+)?)', 1) <> '' "
              "THEN CAST(regexp_extract(value, '^\\s*([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) "
              "WHEN regexp_extract(value, '^\\s*More than\\s+([0-9]+(\\.[0-9]+)?)', 1) <> '' "
              "THEN CAST(regexp_extract(value, '^\\s*More than\\s+([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END")

FACET_VALUES_SQL = _from_clean(f"""
, v AS (
  SELECT DISTINCT 'year' AS facet, CAST(year AS VARCHAR) AS value, CAST(year AS DOUBLE) AS num FROM clean WHERE year IS NOT NULL
  UNION ALL SELECT DISTINCT 'region', region, NULL FROM clean WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'gender', gender, NULL FROM clean WHERE gender IS NOT NULL
  UNION ALL SELECT DISTINCT 'age_bin', age_bin, NULL FROM clean WHERE age_bin IS NOT NULL
  UNION ALL SELECT DISTINCT 'company_size', company_size, NULL FROM clean WHERE company_size IS NOT NULL
  UNION ALL SELECT DISTINCT 'remote_work', remote_work, NULL FROM clean WHERE remote_work IS NOT NULL
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY
    CASE WHEN facet = 'year' THEN num WHEN facet IN ('age_bin', 'company_size') THEN {_RANGE_KEY} ELSE 0 END ASC NULLS LAST,
    value) AS INTEGER) AS position
FROM v""")

_FACETS = ["year", "region", "gender", "age_bin", "company_size", "remote_work"]
SURVEY_RATE_CUBE_SQL = _from_clean(f"""
, f AS (SELECT {', '.join(f"coalesce(CAST({c} AS VARCHAR), '<missing>') AS {c}" for c in _FACETS)},
               treatment, benefits, family_history FROM clean)
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _FACETS)}) AS dims,
       {', '.join(_FACETS)}, count(*) AS n, count(*) FILTER (WHERE treatment = 'Yes') AS treatment_yes,
       count(*) FILTER (WHERE benefits = 'Yes') AS benefits_yes,
       count(*) FILTER (WHERE family_history = 'Yes') AS family_history_yes,
       100.0 * count(*) FILTER (WHERE treatment = 'Yes') / count(*) AS treatment_rate
FROM f GROUP BY CUBE ({', '.join(_FACETS)})""".lstrip())

SURVEY_ADJUSTED_RATES_SQL = f"""
WITH c AS ({SURVEY_CLEAN_SQL}),
r AS (SELECT coalesce(age_bin, '<missing>') || '/' || coalesce(gender, '<missing>') AS stratum, treatment,
             unnest([{{'d': 'company_size', 'v': company_size}}, {{'d': 'country', 'v': country}},
                     {{'d': 'region', 'v': region}}, {{'d': 'year', 'v': CAST(year AS VARCHAR)}}]) AS x FROM c),
w AS (SELECT stratum, count(*) / 4 / (SELECT count(*) FROM c) AS weight FROM r GROUP BY stratum),
g AS (SELECT x.d AS dimension, coalesce(x.v, '<missing>') AS value, stratum, count(*) AS n,
             count(*) FILTER (treatment = 'Yes') AS yes FROM r GROUP BY ALL)
SELECT dimension, value, CAST(sum(n) AS BIGINT) AS n, 100.0 * sum(yes) / sum(n) AS treatment_rate,
       100.0 * sum(weight * yes / n) / sum(weight) AS adjusted_rate, sum(weight) AS coverage
FROM g JOIN w USING (stratum) GROUP BY dimension, value
"""
