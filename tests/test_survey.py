import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.plans import survey as S
from bramble.plans import survey_sql as Q
from tests.oracle import assert_same

CASES = [
    (S.survey_read_raw, Q.SURVEY_READ_RAW_SQL),
    (S.survey_gender_map, Q.SURVEY_GENDER_MAP_SQL),
    (S.survey_country_regions, Q.SURVEY_COUNTRY_REGIONS_SQL),
    (S.survey_clean, Q.SURVEY_CLEAN_SQL),
    (S.survey_profile, Q.SURVEY_PROFILE_SQL),
    (S.survey_missing_rates, Q.SURVEY_MISSING_RATES_SQL),
    (S.survey_top_values, Q.SURVEY_TOP_VALUES_SQL),
    (S.survey_facet_filter, Q.SURVEY_FACET_FILTER_SQL),
    (S.survey_linked_filter, Q.SURVEY_LINKED_FILTER_SQL),
    (S.survey_kpis, Q.SURVEY_KPIS_SQL),
    (S.treatment_rate_by_age_gender, Q.TREATMENT_RATE_BY_AGE_GENDER_SQL),
    (S.benefits_shares, Q.BENEFITS_SHARES_SQL),
    (S.remote_work_shares, Q.REMOTE_WORK_SHARES_SQL),
    (S.interference_among_treated, Q.INTERFERENCE_AMONG_TREATED_SQL),
    (S.yes_share_by_gender, Q.YES_SHARE_BY_GENDER_SQL),
    (S.demographic_hierarchy_counts, Q.DEMOGRAPHIC_HIERARCHY_COUNTS_SQL),
    (S.age_box_stats, Q.AGE_BOX_STATS_SQL),
    (S.support_rates_by_region, Q.SUPPORT_RATES_BY_REGION_SQL),
    (S.region_support_matrix, Q.REGION_SUPPORT_MATRIX_SQL),
    (S.benefits_treatment_counts, Q.BENEFITS_TREATMENT_COUNTS_SQL),
    (S.country_treatment_rates, Q.COUNTRY_TREATMENT_RATES_SQL),
    (S.top_countries_by_respondents, Q.TOP_COUNTRIES_BY_RESPONDENTS_SQL),
    (S.facet_values, Q.FACET_VALUES_SQL),
    (S.survey_adjusted_rates, Q.SURVEY_ADJUSTED_RATES_SQL),
    (S.survey_rate_cube, Q.SURVEY_RATE_CUBE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), sql, d)


def test_gender_rules(spark):
    # Answers made up for the test.
    from bramble.operators.cleaning import normalize_gender
    values = ["M", "Cis Male", "Make", "I'm a woman", "f", "Trans woman", "enby", "Malr", "  ", None,
              "female", "Männlich"]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = dict((r[0], r[1]) for r in df.select("g", normalize_gender("g")).collect())
    assert got["M"] == "Male" and got["Cis Male"] == "Male" and got["Make"] == "Male"
    assert got["I'm a woman"] == "Male"
    assert got["f"] == "Female" and got["Trans woman"] == "Female"
    assert got["enby"] == "Non-binary / Other" and got["Malr"] == "Non-binary / Other"
    assert got["  "] == "Prefer not to say / Unknown" and got[None] == "Prefer not to say / Unknown"
    assert got["female"] == "Female"


def test_age_bins(spark):
    from bramble.operators.cleaning import (AGE_EDGES, AGE_LABELS, COARSE_AGE_EDGES, COARSE_AGE_LABELS,
                                            bin_left_closed, bin_right_closed)
    from bramble.functions.numbers import within
    df = spark.createDataFrame([(float(v),) for v in [12, 13, 20, 49, 50, 80, 81]], "a double")
    got = [r[0] for r in df.select(bin_left_closed(within(F.col("a"), 13, 80), AGE_EDGES, AGE_LABELS)).collect()]
    assert got == [None, "<20", "20–29", "40–49", "50+", "50+", None]
    df = spark.createDataFrame([(float(v),) for v in [-1, 0, 18, 18.5, 200, 201]], "a double")
    got = [r[0] for r in df.select(bin_right_closed(F.col("a"), COARSE_AGE_EDGES, COARSE_AGE_LABELS)).collect()]
    assert got == [None, "0-18", "0-18", "19-25", "66+", None]


def test_shares_sum_to_100(spark, sf0001):
    rows = S.benefits_shares(spark, sf0001).collect()
    assert abs(sum(r["pct"] for r in rows) - 100.0) < 1e-9
    assert [r["position"] for r in sorted(rows, key=lambda r: r["position"])] == list(range(1, len(rows) + 1))


def test_kpis_empty_input(spark, sf0001):
    from bramble.operators.aggregates import kpis
    empty = S.survey_clean(spark, sf0001).limit(0)
    r = kpis(empty, {"treatment_rate": "treatment", "x": "absent"}).collect()[0]
    assert r["n"] == 0 and r["treatment_rate"] is None and r["x"] is None


def test_clean_job_writes_and_reruns(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    first = S.run_survey_clean_job(spark, sf0001, out)
    n = first.count()
    assert n == S.survey_raw(spark, sf0001).count()
    second = S.run_survey_clean_job(spark, sf0001, out)
    assert second.count() == n
    csv = spark.read.option("header", True).csv(out + "/csv")
    assert csv.count() == n


def test_prepare_job(spark, sf0001, tmp_path):
    out = S.run_survey_prepare_job(spark, sf0001, str(tmp_path / "prep"))
    assert out.columns[0] == "year" and len(out.columns) == 14
    assert out.where(F.col("year").isNull()).count() == 0
    assert out.where(F.col("gender").isNull()).count() == 0


def test_filtered_figures_from_the_cube(spark, sf0001):
    from bramble.operators.aggregates import kpis
    cube = S.survey_rate_cube(spark, sf0001)
    figures = {"treatment_rate": "treatment", "benefits_rate": "benefits", "family_history_rate": "family_history"}
    for filters in ({}, {"gender": ["Male", "Female"]}, {"year": ["2014"], "region": ["Europe"], "gender": []},
                    {"region": ["nowhere"]}):
        rows = S.survey_clean(spark, sf0001)
        for c, values in filters.items():
            rows = rows.where(F.col(c).cast("string").isin(*values)) if values else rows
        assert S.kpis_from_cube(cube, **filters).collect() == kpis(rows, figures).collect()


def test_associations_by_hand(spark, sf0001):
    rows = S.survey_clean(spark, sf0001).toPandas()
    yes = (rows["treatment"] == "Yes").to_numpy()
    got = {r["factor"]: r for r in S.treatment_associations(spark, sf0001).collect()}
    assert len(got) == 17
    for factor, r in got.items():
        levels = rows[factor].astype(object).where(rows[factor].notna(), None)
        chi = 0.0
        for level in set(levels):
            inside = np.array([v == level for v in levels])
            for outcome in (yes, ~yes):
                expected = inside.sum() * outcome.sum() / len(rows)
                chi += ((inside & outcome).sum() - expected) ** 2 / expected
        assert r["levels"] == len(set(levels)) and r["chi_square"] == pytest.approx(chi)
        assert r["strength"] == pytest.approx((chi / len(rows)) ** 0.5)
    assert [r["rank"] for r in sorted(got.values(), key=lambda r: (-r["strength"], r["factor"]))] == list(range(1, 18))


def test_dashboard_shows_the_panels_of_the_single_queries(spark, sf0001):
    everyone = S.survey_dashboard(spark, sf0001, year=None, lists={}).collect()
    shown = {(r["panel"], r["group_1"], r["group_2"], r["measure"]): r["value"] for r in everyone}
    assert len(shown) == len(everyone)
    panels = [("kpis", S.survey_kpis, [], {"n": "n", "treatment_rate": "treatment_rate"}),
              ("treatment_by_age_gender", S.treatment_rate_by_age_gender, ["age_bin", "gender"], {"rate": "rate"}),
              ("benefits_shares", S.benefits_shares, ["benefits"], {"count": "count", "pct": "pct"}),
              ("remote_work_shares", S.remote_work_shares, ["remote_work"], {"pct": "pct"}),
              ("interference_among_treated", S.interference_among_treated, ["work_interfere"], {"pct": "pct"}),
              ("yes_share_by_gender", S.yes_share_by_gender, ["gender", "metric"], {"count": "count"}),
              ("age_box", S.age_box_stats, ["gender"], {"median": "median", "max_v": "max_age"}),
              ("support_by_region", S.support_rates_by_region, ["region"], {"seek_yes": "seek_yes"}),
              ("benefits_treatment", S.benefits_treatment_counts, ["benefits", "treatment"], {"count": "count"}),
              ("region_support_matrix", S.region_support_matrix, ["region", "metric"], {"rate": "rate"}),
              ("country_map", S.country_treatment_rates, ["country"], {"n": "n", "treatment_rate": "treatment_rate"}),
              ("top_countries", S.top_countries_by_respondents, ["country", "position"], {"n": "n"})]
    for panel, query, groups, measures in panels:
        for row in query(spark, sf0001).collect():
            key = [None if row[g] is None else str(row[g]) for g in groups] + [None] * (2 - len(groups))
            for measure, column in measures.items():
                assert shown[panel, *key, measure] == pytest.approx(float(row[column])), (panel, key)
