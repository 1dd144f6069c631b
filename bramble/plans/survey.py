"""Survey jobs: raw export -> clean table -> dashboard panels and profiles.

Each job takes ``(spark, tables_dir)`` and reads ``survey_responses`` from that folder. The
cleaners are narrow transformations that pipeline into the Parquet scan; every panel is one
aggregation over the cleaned rows, so a panel costs one scan and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.functions.text import blank_to_null, label_missing
from bramble.operators import aggregates as agg
from bramble.operators.cleaning import (AGE_LABELS, CLEAN_COLUMNS, RAW_SURVEY_COLUMNS,
                                        clean_survey, country_region, flag_region,
                                        normalize_gender, prepare_survey, read_survey_raw)
from bramble.operators.filters import (drop_invalid_rows, facet_filter, linked_filter, rename_columns,
                                       select_columns)
from bramble.operators.ordering import (priority_order, range_label_key, small_positions,
                                        top_k)
from bramble.operators.profile import missing_rates, profile_schema, top_values
from bramble.session import durable, scratch_path
from bramble.sources.files import all_text_schema, read_csv, read_csv_folder, write_csv, write_parquet
from bramble.sources.tables import read_table

# Display order of Yes/No style answers, then of work-interference answers.
ANSWER_PRIORITY = ["Yes", "No", "Don't know", "Not sure", "<missing>"]
INTERFERENCE_PRIORITY = ["Never", "Rarely", "Sometimes", "Often", "Don't know", "<missing>"]

# Dashboard filters offered to the user.
FACETS = ["year", "region", "gender", "age_bin", "company_size", "remote_work"]


def survey_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export with all 27 columns as text and missing-value tokens as NULL."""
    return read_survey_raw(read_table(spark, tables_dir, "survey_responses"))


def survey_folder_ingest(spark: SparkSession, folder: str, file_col: str = "source_file",
                         multiline: bool = True) -> DataFrame:
    """Every CSV export in the landing ``folder`` as one raw table, with each row's file name.

    All 27 columns are read as text and missing-value tokens become NULL, as for a single
    export. Free-text comments may hold line breaks inside quotes, so files are read whole
    (``multiline``) and the read runs in parallel across the files of the folder. A folder
    without a CSV file raises.
    """
    df = read_csv_folder(spark, folder, all_text_schema(RAW_SURVEY_COLUMNS), file_col=file_col,
                         multiline=multiline)
    return read_survey_raw(df, keep=[file_col])


def survey_csv_import(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One CSV export as the raw table: the 27 columns as text, filled by their names in the header.

    The order of the columns in the file does not matter; a header that lacks one fails. Missing-value
    tokens become NULL, all other cells stay as they are, line breaks inside quotes included
    (without ``multiline`` a large file is read by several tasks, but may hold no such breaks).
    """
    return read_survey_raw(read_csv(spark, path, multiline=multiline))


def survey_export(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  renamed: Mapping[str, str] | None = None, numeric: Sequence[str] = (),
                  multiline: bool = True) -> DataFrame:
    """One CSV export as text, stripped, with blank and missing-value tokens as NULL.

    Rows without a number in one of the ``numeric`` columns are dropped; then the wanted
    ``columns`` are kept and ``renamed``.
    """
    raw = survey_csv_import(spark, path, multiline)
    rows = drop_invalid_rows(raw.select(*[blank_to_null(c).alias(c) for c in raw.columns]), numeric)
    return rename_columns(select_columns(rows, columns), renamed or {})


def survey_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_survey(survey_raw(spark, tables_dir))


def survey_read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_raw(spark, tables_dir)


def survey_gender_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct gender text with its group; rules run once per distinct value."""
    g = survey_raw(spark, tables_dir).groupBy(F.col("Gender").alias("gender_raw")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return g.select("gender_raw", normalize_gender("gender_raw").alias("gender"), "n")


def survey_country_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = survey_raw(spark, tables_dir).groupBy(F.col("Country").alias("country")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return g.select("country", country_region("country").alias("region"),
                    flag_region("country").alias("flag_region"), "n")


def run_survey_clean_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean the export, write Parquet partitioned by year and a CSV copy, both overwriting.

    Returns the table read back from Parquet, so later steps start from the written files.
    """
    clean = survey_clean(spark, tables_dir)
    parquet_dir, csv_dir = f"{out_dir}/parquet", f"{out_dir}/csv"
    write_parquet(clean, parquet_dir, partition_by=["year"])
    write_csv(clean, csv_dir)
    back = spark.read.parquet(parquet_dir)
    return back.select(*[F.col(c).cast("int") if c == "year" else F.col(c) for c in CLEAN_COLUMNS])


def survey_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_survey_clean_job(spark, tables_dir, scratch_path(spark, "survey_clean"))


def run_survey_prepare_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    prepared = prepare_survey(survey_raw(spark, tables_dir))
    write_csv(prepared, out_dir)
    return prepared


def survey_prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_survey_prepare_job(spark, tables_dir, scratch_path(spark, "survey_prepared"))


def survey_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_schema(survey_raw(spark, tables_dir))


def survey_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rates(survey_raw(spark, tables_dir), top=20)


def survey_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_values(survey_raw(spark, tables_dir), RAW_SURVEY_COLUMNS[:10], k=10)


def survey_facet_filter(spark: SparkSession, tables_dir: str, year: int | None = 2014,
                        region: Sequence[str] = (), gender: Sequence[str] = (),
                        age_bin: Sequence[str] = tuple(AGE_LABELS), company_size: Sequence[str] = (),
                        remote_work: Sequence[str] = ()) -> DataFrame:
    # The rules of the cleaner and of the filter together are too long for one compiled stage.
    return facet_filter(durable(survey_clean(spark, tables_dir)), year=year, lists={
        "region": region, "gender": gender, "age_bin": age_bin,
        "company_size": company_size, "remote_work": remote_work})


def survey_linked_filter(spark: SparkSession, tables_dir: str, age_bin: str | None = "30–39",
                         country: str | None = None, region: str | None = "Europe") -> DataFrame:
    return linked_filter(survey_clean(spark, tables_dir),
                         {"age_bin": age_bin, "country": country, "region": region})


def survey_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.kpis(survey_clean(spark, tables_dir), {
        "treatment_rate": "treatment", "benefits_rate": "benefits",
        "family_history_rate": "family_history"})


def treatment_rate_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.rate_by_group(survey_clean(spark, tables_dir), ["age_bin", "gender"], "treatment",
                             count_name="treat_yes", rate_name="rate")


def benefits_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = agg.category_shares(survey_clean(spark, tables_dir), "benefits")
    return small_positions(shares, priority_order("benefits", ANSWER_PRIORITY)) \
        .select(F.col("position").cast("int"), "benefits", "count", "pct")


def remote_work_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.category_shares(survey_clean(spark, tables_dir), "remote_work")


def interference_among_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    treated = survey_clean(spark, tables_dir).where(F.col("treatment") == "Yes")
    shares = agg.category_shares(treated, "work_interfere")
    return small_positions(shares, priority_order("work_interfere", INTERFERENCE_PRIORITY)) \
        .select(F.col("position").cast("int"), "work_interfere", "count", "pct")


def yes_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.yes_composition(survey_clean(spark, tables_dir), "gender", {
        "Benefits available": "benefits", "Encourages help-seeking": "seek_help"})


def demographic_hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = agg.hierarchy_counts(survey_clean(spark, tables_dir), ["gender", "age_bin"])
    return h.select("level", "gender", "age_bin", "count")


def age_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = agg.box_stats(survey_clean(spark, tables_dir), "gender", "age")
    return b.withColumnsRenamed({"min_v": "min_age", "max_v": "max_age"})


def support_rates_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.multi_rate_by_group(survey_clean(spark, tables_dir), "region", {
        "benefits_yes": "benefits", "seek_yes": "seek_help", "treatment_yes": "treatment"})


def region_support_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.rate_matrix(survey_clean(spark, tables_dir), "region", {
        "Benefits": "benefits", "Seek help": "seek_help", "Anonymity": "anonymity"})


def benefits_treatment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cross_counts(survey_clean(spark, tables_dir), "benefits", "treatment")


def country_treatment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.multi_rate_by_group(survey_clean(spark, tables_dir), "country",
                                   {"treatment_rate": "treatment"})


def top_countries_by_respondents(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """The k largest countries by respondents (not the highest rates)."""
    rates = country_treatment_rates(spark, tables_dir)
    top = top_k(rates, [F.col("n").desc(), F.col("country").asc()], k)
    return top.select(F.col("position").cast("int"), "country", "n", "treatment_rate")


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL values of each filter in display order: years numerically, range
    labels by their leading number, other text alphabetically."""
    v = agg.facet_values(survey_clean(spark, tables_dir), FACETS)
    by_range = F.col("facet").isin("age_bin", "company_size")
    key = (F.when(F.col("facet") == "year", F.col("value").try_cast("double"))
           .when(by_range, range_label_key("value"))
           .otherwise(F.lit(0.0)))
    w = Window.partitionBy("facet").orderBy(key.asc_nulls_last(), F.col("value").asc())
    return v.withColumn("position", F.row_number().over(w).cast("int"))


def survey_age_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_quartiles(survey_clean(spark, tables_dir), "country", "age")


def survey_dashboard(spark: SparkSession, tables_dir: str, year: int | None = 2014,
                     lists: dict | None = None, selections: dict | None = None) -> DataFrame:
    """One dashboard refresh as a long table (panel, group_1, group_2, measure, value).

    Facet filters apply to every panel; the linked selections (clicked age bin, country and
    region) apply to all panels except the treatment-by-age, region-rate and country panels.
    The answers are cleaned and stored once; each panel is one small aggregation of the stored rows.
    """
    lists = {"age_bin": list(AGE_LABELS)} if lists is None else lists
    selections = {"age_bin": None, "country": None, "region": None} if selections is None else selections
    base = facet_filter(durable(survey_clean(spark, tables_dir)), year=year, lists=lists)
    linked = linked_filter(base, selections)

    def long(df: DataFrame, panel: str, g1: str | None, g2: str | None, measures: list[str]) -> DataFrame:
        """The panel's measures as rows; one unpivot, so the panel is computed once."""
        gcols = [F.col(g1).cast("string") if g1 else F.lit(None).cast("string"),
                 F.col(g2).cast("string") if g2 else F.lit(None).cast("string")]
        wide = df.select(gcols[0].alias("group_1"), gcols[1].alias("group_2"),
                         *[F.col(m).cast("double").alias(m) for m in measures])
        return wide.unpivot(["group_1", "group_2"], measures, "measure", "value").select(
            F.lit(panel).alias("panel"), "group_1", "group_2", "measure", "value")

    k = agg.kpis(linked, {"treatment_rate": "treatment", "benefits_rate": "benefits",
                          "family_history_rate": "family_history"})
    panels = [
        long(k, "kpis", None, None, ["n", "treatment_rate", "benefits_rate", "family_history_rate"]),
        long(agg.rate_by_group(base, ["age_bin", "gender"], "treatment"), "treatment_by_age_gender",
             "age_bin", "gender", ["n", "yes", "rate"]),
        long(agg.category_shares(linked, "benefits"), "benefits_shares", "benefits", None, ["count", "pct"]),
        long(agg.category_shares(linked, "remote_work"), "remote_work_shares", "remote_work", None,
             ["count", "pct"]),
        long(agg.category_shares(linked.where(F.col("treatment") == "Yes"), "work_interfere"),
             "interference_among_treated", "work_interfere", None, ["count", "pct"]),
        long(agg.yes_composition(linked, "gender", {"Benefits available": "benefits",
                                                    "Encourages help-seeking": "seek_help"}),
             "yes_share_by_gender", "gender", "metric", ["count", "rate"]),
        long(agg.hierarchy_counts(linked, ["gender", "age_bin"]), "demographic_hierarchy",
             "gender", "age_bin", ["count"]),
        long(agg.box_stats(linked, "gender", "age"), "age_box", "gender", None,
             ["n", "min_v", "q1", "median", "q3", "max_v", "lower_whisker", "upper_whisker", "outliers"]),
        long(agg.multi_rate_by_group(linked, "region", {"benefits_yes": "benefits", "seek_yes": "seek_help",
                                                        "treatment_yes": "treatment"}),
             "support_by_region", "region", None, ["n", "benefits_yes", "seek_yes", "treatment_yes"]),
        long(agg.cross_counts(linked, "benefits", "treatment"), "benefits_treatment", "benefits",
             "treatment", ["count"]),
        long(agg.rate_matrix(base, "region", {"Benefits": "benefits", "Seek help": "seek_help",
                                              "Anonymity": "anonymity"}),
             "region_support_matrix", "region", "metric", ["rate"]),
        long(agg.multi_rate_by_group(base, "country", {"treatment_rate": "treatment"}), "country_map",
             "country", None, ["n", "treatment_rate"]),
        long(top_k(agg.multi_rate_by_group(linked, "country", {"treatment_rate": "treatment"}),
                   [F.col("n").desc(), F.col("country").asc()], 12), "top_countries", "country", "position",
             ["n", "treatment_rate"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out



def survey_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the clean survey for every combination of the dashboard's filters, as a stored table.

    One row per subset of ``FACETS`` (dims) and observed combination of its values; NULL answers show
    as <missing>, and filters outside the subset are NULL. Any filtered headline figure can be read
    from it with ``kpis_from_cube``. The answers are read once: they are counted per combination of all
    six filters, and the 64 subsets add up these counts.
    """
    counts = {"treatment_yes": "treatment", "benefits_yes": "benefits", "family_history_yes": "family_history"}
    finest = durable(survey_clean(spark, tables_dir).groupBy(*[label_missing(c).alias(c) for c in FACETS]).agg(
        F.count(F.lit(1)).alias("n"), *[agg.yes_count(c).alias(name) for name, c in counts.items()]))
    dims = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FACETS])
    cube = finest.cube(*FACETS).agg(dims.alias("dims"), *[F.sum(c).alias(c) for c in ("n", *counts)])
    return durable(cube.select("dims", *FACETS, "n", *counts, agg.pct(F.col("treatment_yes"), F.col("n"))
                               .alias("treatment_rate")))


def kpis_from_cube(cube: DataFrame, **filters: Sequence[str]) -> DataFrame:
    """The headline figures under the given filters (lists of texts by facet), read from the cube."""
    chosen = {c: values for c, values in filters.items() if values}
    rows = cube.where(F.col("dims") == ",".join(c for c in FACETS if c in chosen))
    for c, values in chosen.items():
        rows = rows.where(F.col(c).isin(*values))
    rates = {f"{c}_rate": agg.pct(F.sum(f"{c}_yes"), F.sum("n")) for c in ("treatment", "benefits", "family_history")}
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[rate.alias(name) for name, rate in rates.items()])


def treatment_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each factor of the survey goes along with treatment, by chi-square.

    All factors are counted in one pass, stacked as (factor, level). strength is the square root of
    chi_square / n, between 0 and 1; both are NULL for a factor with one level or with one outcome only.
    """
    factors = [c for c in CLEAN_COLUMNS if c not in ("age", "treatment")]
    rows = survey_clean(spark, tables_dir).select(
        (F.col("treatment").eqNullSafe("Yes")).cast("int").alias("treated"),
        *[label_missing(c).alias(c) for c in factors])
    levels = rows.unpivot("treated", factors, "factor", "level").groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("treated").alias("yes"))
    whole = Window.partitionBy("factor")
    share = F.sum("yes").over(whole) / F.sum("n").over(whole)
    expected = F.col("n") * F.col("share")
    square = F.pow(F.col("yes") - expected, 2)
    tested = levels.withColumn("share", share).groupBy("factor").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("n").alias("n"),
        F.sum(F.try_divide(square, expected) + F.try_divide(square, F.col("n") - expected)).alias("chi_square"))
    tested = tested.withColumn("chi_square", F.when(F.col("levels") > 1, F.col("chi_square"))) \
        .withColumn("strength", F.sqrt(F.col("chi_square") / F.col("n")))
    return small_positions(tested, [F.col("strength").desc_nulls_last(), F.col("factor").asc()], "rank") \
        .select("factor", "levels", "chi_square", "strength", F.col("rank").cast("int"))


def survey_adjusted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment rates of company sizes, countries, regions and years, compared at equal ages and genders."""
    return agg.adjusted_rates(survey_clean(spark, tables_dir), ["company_size", "country", "region", "year"],
                              ["age_bin", "gender"], "treatment", "treatment_rate")
