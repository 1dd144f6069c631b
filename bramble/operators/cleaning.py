"""Cleaning jobs for the raw survey export: whole-column native rewrites, no shuffle, no UDF.

``clean_survey`` builds the 19-column dashboard table; ``prepare_survey`` is the second,
coarser cleaner (normalized names, flag regions, wide age bins, labelled missing values).
Both keep one output row per input row, so they pipeline into the scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.functions.numbers import parse_decimal, within
from bramble.functions.text import (MISSING_LABEL, col_of, contains_any, label_missing,
                                    map_lookup, strip_ws, whole_word_any)

# The 27 columns of the raw survey export, in export order.
RAW_SURVEY_COLUMNS = [
    "Timestamp", "Age", "Gender", "Country", "state", "self_employed", "family_history",
    "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "benefits",
    "care_options", "wellness_program", "seek_help", "anonymity", "leave",
    "mental_health_consequence", "phys_health_consequence", "coworkers", "supervisor",
    "mental_health_interview", "phys_health_interview", "mental_vs_physical", "obs_consequence",
    "comments",
]

# Cell texts that mean "missing" in the export (exact, case-sensitive, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
                  "<NA>", "#N/A", "#NA"]

# Yes/No style answers: lowercased stripped text -> canonical answer.
ANSWER_MAP = {
    "yes": "Yes", "y": "Yes",
    "no": "No", "n": "No",
    "don't know": "Don't know", "dont know": "Don't know", "dk": "Don't know",
    "not sure": "Don't know", "notsure": "Don't know",
    "unknown": "Unknown", "": "Unknown",
}

# The answer columns the dashboard cleaner normalizes.
ANSWER_COLUMNS = ["benefits", "treatment", "remote_work", "family_history", "self_employed",
                  "tech_company", "care_options", "wellness_program", "seek_help", "anonymity"]

# World regions of the dashboard cleaner: region -> lowercased country names.
REGION_COUNTRIES = {
    "North America": ["united states", "canada", "mexico"],
    "Europe": ["united kingdom", "ireland", "germany", "france", "netherlands", "sweden",
               "norway", "denmark", "finland", "belgium", "switzerland", "austria", "spain",
               "italy", "portugal", "poland", "czech republic", "romania", "hungary", "greece",
               "russia", "ukraine"],
    "Oceania": ["australia", "new zealand"],
    "Asia": ["india", "china", "japan", "singapore", "philippines", "pakistan", "israel",
             "taiwan", "south korea"],
    "South America": ["brazil", "argentina", "chile", "colombia", "peru"],
    "Africa": ["south africa", "nigeria", "kenya", "egypt", "morocco"],
}

# The second cleaner's North America list (lowercased); everything else is 'Other'.
FLAG_REGION_MEMBERS = ["united states", "usa", "us", "canada"]

# Company size labels kept as they are, in display rank order; anything else is 'Unknown'.
COMPANY_SIZES = ["1-5", "6-25", "26-100", "100-500", "500-1000", "More than 1000"]

# Dashboard age bins, left-closed: edges and labels (en dashes).
AGE_EDGES = [0, 20, 30, 40, 50, 100]
AGE_LABELS = ["<20", "20–29", "30–39", "40–49", "50+"]

# Second cleaner's age bins, right-closed with 0 included: edges and labels.
COARSE_AGE_EDGES = [0, 18, 25, 35, 45, 55, 65, 200]
COARSE_AGE_LABELS = ["0-18", "19-25", "26-35", "36-45", "46-55", "56-65", "66+"]

# Gender rule words.
MALE_WORDS = ["male", "man", "m"]
FEMALE_WORDS = ["female", "woman", "f"]
NONBINARY_PARTS = ["non", "nb", "enby", "genderqueer", "trans", "queer", "fluid", "agender"]
MALE_TYPOS = ["make", "mail", "mal"]

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Output columns of the dashboard cleaner, in order.
CLEAN_COLUMNS = ["year", "age", "age_bin", "gender", "country", "region", "state",
                 "company_size", "benefits", "treatment", "work_interfere", "remote_work",
                 "family_history", "self_employed", "tech_company", "care_options",
                 "wellness_program", "seek_help", "anonymity"]

# Output columns of the second cleaner, in order.
PREPARED_COLUMNS = ["year", "region", "gender", "age_bin", "company_size", "remote_work",
                    "treatment", "work_interfere", "benefits", "family_history", "seek_help",
                    "care_options", "wellness_program", "anonymity"]


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def null_missing_tokens(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    v = col_of(c).cast("string")
    return F.when(~v.isin(*tokens), v)


def read_survey_raw(df: DataFrame, columns: Sequence[str] = RAW_SURVEY_COLUMNS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """The export as text: required columns in export order, missing-value tokens as NULL,
    then the ``keep`` columns unchanged."""
    require_columns(df, columns)
    return df.select(*[null_missing_tokens(c).alias(c) for c in columns], *keep)


def normalize_answer(c: str | Column) -> Column:
    """Yes / No / Don't know / Unknown from stray spellings; other text passes through stripped."""
    s = strip_ws(col_of(c))
    return F.coalesce(map_lookup(F.lower(s), ANSWER_MAP), s, F.lit("Unknown"))


def normalize_gender(c: str | Column) -> Column:
    """Four gender groups from free text; the first matching rule wins."""
    t = F.lower(strip_ws(col_of(c)))
    return (F.when(t.isNull() | (t == ""), F.lit("Prefer not to say / Unknown"))
            .when(whole_word_any(t, MALE_WORDS) & ~t.contains("female"), F.lit("Male"))
            .when(whole_word_any(t, FEMALE_WORDS), F.lit("Female"))
            .when(contains_any(t, NONBINARY_PARTS), F.lit("Non-binary / Other"))
            .when(t.isin(*MALE_TYPOS), F.lit("Male"))
            .otherwise(F.lit("Non-binary / Other")))


def country_region(c: str | Column, regions: Mapping[str, Sequence[str]] = REGION_COUNTRIES) -> Column:
    """World region of a country name; NULL or blank is 'Unknown', unlisted is 'Other / Unknown'."""
    key = F.lower(strip_ws(col_of(c)))
    lookup = {name: region for region, names in regions.items() for name in names}
    return (F.when(key.isNull() | (key == ""), F.lit("Unknown"))
            .otherwise(F.coalesce(map_lookup(key, lookup), F.lit("Other / Unknown"))))


def flag_region(c: str | Column, members: Sequence[str] = FLAG_REGION_MEMBERS) -> Column:
    key = F.lower(strip_ws(col_of(c)))
    return F.when(key.isin(*members), F.lit("North America")).otherwise(F.lit("Other"))


def restrict_categories(c: str | Column, allowed: Sequence[str] = COMPANY_SIZES,
                        other: str = "Unknown") -> Column:
    v = col_of(c)
    return F.when(v.isin(*allowed), v).otherwise(F.lit(other))


def derive_year(c: str | Column) -> Column:
    """Year of a 'yyyy-MM-dd HH:mm:ss' timestamp text (stripped); NULL for anything else."""
    s = strip_ws(col_of(c))
    ts = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.year(ts)).cast("int")


def bin_left_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin [edges[i], edges[i+1]) holding ``c``; NULL outside."""
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((c >= lo) & (c < hi), F.lit(label)).otherwise(out)
    return out


def bin_right_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding ``c``, the first bin also closed left."""
    out = F.lit(None).cast("string")
    bins = list(zip(edges[:-1], edges[1:], labels))
    for i, (lo, hi, label) in reversed(list(enumerate(bins))):
        low_ok = (c >= lo) if i == 0 else (c > lo)
        out = F.when(low_ok & (c <= hi), F.lit(label)).otherwise(out)
    return out


def clean_survey(raw: DataFrame) -> DataFrame:
    """The 19-column dashboard table from ``read_survey_raw`` output; every row kept."""
    age = within(parse_decimal("Age"), 13, 80)
    cols = {
        "year": derive_year("Timestamp"),
        "age": age,
        "age_bin": bin_left_closed(age, AGE_EDGES, AGE_LABELS),
        "gender": normalize_gender("Gender"),
        "country": F.col("Country"),
        "region": country_region("Country"),
        "state": F.col("state"),
        "company_size": restrict_categories("no_employees"),
        "work_interfere": F.col("work_interfere"),
    }
    for a in ANSWER_COLUMNS:
        cols[a] = normalize_answer(a)
    return raw.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lowercase, spaces to '_', then delete non-word characters; collisions are errors."""
    names = []
    for c in df.columns:
        n = c.strip().lower().replace(" ", "_")
        names.append(re.sub(r"[^\w]", "", n))
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, required: Sequence[str], dtype: str = "string") -> DataFrame:
    """Add absent required columns as NULL and put them in the required order."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(dtype).alias(c)
                       for c in required])


def prepare_survey(raw: DataFrame) -> DataFrame:
    """Second cleaner: flag region, coarse age bins, missing labelled, rows without a year dropped."""
    df = normalize_column_names(raw)
    df = conform_schema(df, [c.lower() for c in RAW_SURVEY_COLUMNS])
    age = parse_decimal("age")
    cols = {
        "year": derive_year("timestamp"),
        "region": flag_region("country"),
        "age_bin": bin_right_closed(age, COARSE_AGE_EDGES, COARSE_AGE_LABELS),
        "company_size": strip_ws("no_employees"),
    }
    for c in ["gender", "remote_work", "treatment", "work_interfere", "benefits", "family_history",
              "seek_help", "care_options", "wellness_program", "anonymity"]:
        cols[c] = F.col(c)
    out = df.select(*[cols[c].alias(c) for c in PREPARED_COLUMNS]).where(F.col("year").isNotNull())
    return out.select("year", *[label_missing(c, MISSING_LABEL).alias(c) for c in PREPARED_COLUMNS[1:]])
