"""Placement metrics: rates, packages, CGPA views, recruiters and skills.

Metrics read a fact summary built by :func:`placement_facts` over the clean
placement table (``cleaning.clean_placements``). The summary holds, per key,
the row count, placed count, package total over placed rows and CGPA
statistics, all additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators.cleaning import clean_placements
from campus_analytics.operators.ranking import complete_domain, top_k, whole
from campus_analytics.operators.summary import FactSet, fact_set, facts
from campus_analytics.sources.tables import materialize

ALL_SETS = ("all", "department", "band", "status", "gender", "company", "skill")


def _placed():
    return F.col("placed") == 1


def company_key(company="company"):
    """Recruiter name with edge white space removed; null when then empty."""
    name = X.strip(F.col(company))
    return F.when(X.non_blank(name), name)


def placement_facts(clean: DataFrame, sets=ALL_SETS) -> DataFrame:
    """Summary (set, key, n, n_placed, package_total, cgpa_total, cgpa_lo, cgpa_hi).

    ``package_total``, ``cgpa_lo`` and ``cgpa_hi`` are over placed rows only;
    ``cgpa_total`` is over all rows of the key. For the ``skill`` set, ``n``
    counts token occurrences over placed rows.
    """
    defs = {
        "all": FactSet("all"),
        "department": FactSet("department", F.col("department"), X.non_blank("department")),
        "band": FactSet("band", F.col("cgpa_band")),
        "status": FactSet("status", F.col("placed")),
        "gender": FactSet("gender", F.col("gender_label")),
        "company": FactSet("company", company_key(), _placed()),
        "skill": FactSet("skill", X.split_skills("skills"),
                         _placed() & F.col("skills").isNotNull(), multi=True),
    }
    placed_cgpa = F.when(_placed(), F.col("cgpa"))
    return facts(
        clean,
        [defs[s] for s in sets],
        {
            "n": F.count(F.lit(1)),
            "n_placed": F.sum("placed").cast("long"),
            "package_total": F.sum(F.when(_placed(), F.col("package_lpa"))),
            "cgpa_total": F.sum("cgpa"),
            "cgpa_lo": F.min(placed_cgpa),
            "cgpa_hi": F.max(placed_cgpa),
        },
    )


def overall_rate(fx: DataFrame) -> DataFrame:
    """(n, n_placed, rate_text): placed share as text with one digit and '%'."""
    return fact_set(fx, "all").select(
        F.col("n").cast("long").alias("n"),
        F.col("n_placed"),
        X.percent_text(F.col("n_placed") * 100.0 / F.col("n")).alias("rate_text"),
    )


def overall_rate_value(fx: DataFrame) -> DataFrame:
    """(rate): the overall placed share as a fraction, three digits."""
    return fact_set(fx, "all").select(X.r3(F.col("n_placed") / F.col("n")).alias("rate"))


def overall_avg_package(fx: DataFrame) -> DataFrame:
    """(avg_package): mean package of placed rows, or 0.0 when nobody is placed."""
    return fact_set(fx, "all").select(
        F.coalesce(X.r2(F.col("package_total") / F.col("n_placed")), F.lit(0.0))
        .alias("avg_package")
    )


def rate_by_department(fx: DataFrame) -> DataFrame:
    """(department, rate): placed share per department, three digits."""
    return fact_set(fx, "department").select(
        F.col("key").alias("department"), X.r3(F.col("n_placed") / F.col("n")).alias("rate")
    )


def package_by_department(fx: DataFrame) -> DataFrame:
    """(department, avg_package) over placed rows; departments with none are absent."""
    return fact_set(fx, "department").filter(F.col("n_placed") > 0).select(
        F.col("key").alias("department"),
        X.r2(F.col("package_total") / F.col("n_placed")).alias("avg_package"),
    )


def cgpa_distribution(fx: DataFrame) -> DataFrame:
    """(band, ordinal, n) for all four CGPA bands, zeros included."""
    bands = fact_set(fx, "band")
    return complete_domain(
        bands, F.col("key"), [b[0] for b in X.CGPA_BANDS],
        {"n": lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("long")},
        key_name="band",
    )


def cgpa_by_placement(fx: DataFrame) -> DataFrame:
    """(status, avg_cgpa) for 'Placed' and 'Not Placed'; an absent status is omitted."""
    status = fact_set(fx, "status")
    return status.select(
        F.when(F.col("key") == "1", "Placed").otherwise("Not Placed").alias("status"),
        X.r2(F.col("cgpa_total") / F.col("n")).alias("avg_cgpa"),
    )


def cgpa_extent(fx: DataFrame) -> DataFrame:
    """(lo, hi): CGPA range of placed rows widened by 0.5, clipped to 0..10."""
    return fact_set(fx, "all").filter(F.col("n_placed") > 0).select(
        F.greatest(F.lit(0.0), F.col("cgpa_lo") - 0.5).alias("lo"),
        F.least(F.lit(10.0), F.col("cgpa_hi") + 0.5).alias("hi"),
    )


def company_counts(fx: DataFrame) -> DataFrame:
    """(company, n): placed rows per stripped, case-kept recruiter name."""
    return fact_set(fx, "company").select(
        F.col("key").alias("company"), F.col("n").cast("long").alias("n")
    )


def skill_counts(fx: DataFrame) -> DataFrame:
    """(skill, n): lower-cased skill token occurrences over placed rows."""
    return fact_set(fx, "skill").select(
        F.col("key").alias("skill"), F.col("n").cast("long").alias("n")
    )


def top_companies(fx: DataFrame, k: int = 10) -> DataFrame:
    """(rank, company, n): most placed rows first, ties by name."""
    ranked = top_k(company_counts(fx), [F.col("n").desc(), F.col("company").asc()], k)
    return ranked.select("rank", "company", "n")


def top_skills(fx: DataFrame, k: int = 10) -> DataFrame:
    """(rank, skill, n): most frequent tokens first, ties by token."""
    ranked = top_k(skill_counts(fx), [F.col("n").desc(), F.col("skill").asc()], k)
    return ranked.select("rank", "skill", "n")


def gender_placement(fx: DataFrame) -> DataFrame:
    """(gender, not_placed, placed) crosstab; nothing unless two genders occur."""
    genders = whole(fact_set(fx, "gender"), "_labels", F.count(F.lit(1)))
    return genders.filter(F.col("_labels") >= 2).select(
        F.col("key").alias("gender"),
        (F.col("n") - F.col("n_placed")).cast("long").alias("not_placed"),
        F.col("n_placed").cast("long").alias("placed"),
    )


def department_extremes(fx: DataFrame) -> DataFrame:
    """Best department by rounded rate and by rounded package; ties to the smallest name.

    Both come from one aggregate over the department summary. A pair is null
    when its breakdown is empty; there is no row when both are.
    """
    depts = fact_set(fx, "department").select(
        F.col("key").alias("department"),
        X.r3(F.col("n_placed") / F.col("n")).alias("rate"),
        F.when(F.col("n_placed") > 0, X.r2(F.col("package_total") / F.col("n_placed")))
        .alias("pkg"),
    )
    d, rate, pkg = F.col("department"), F.col("rate"), F.col("pkg")
    one = depts.agg(
        F.min_by(d, F.struct(-rate, d)).alias("best_rate_department"),
        F.max(rate).alias("best_rate"),
        F.min_by(F.when(pkg.isNotNull(), d), F.when(pkg.isNotNull(), F.struct(-pkg, d)))
        .alias("best_package_department"),
        F.max(pkg).alias("best_package"),
    )
    return one.filter(F.col("best_rate_department").isNotNull())


def label_audit(clean: DataFrame, sample_size: int = 5) -> DataFrame:
    """(n_unmapped, sample): rows whose placement label is not recognised.

    Nulls (normalised to 'unknown') are not counted. ``sample`` holds up to
    ``sample_size`` distinct unrecognised labels, smallest first.
    """
    label = X.normalize_label("placement")
    unmapped = clean.filter(~X.is_known_placement_label("placement") & (label != "unknown"))
    # Read twice below, but counted in one scan.
    per_label = materialize(unmapped.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n")))
    total = per_label.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    # A row-number filter plans as a per-task limit before the single merge,
    # so however many distinct labels there are, only a few reach one task.
    first = per_label.withColumn("_pos", F.row_number().over(Window.orderBy("label"))).filter(
        F.col("_pos") <= sample_size)
    return first.agg(F.array_sort(F.collect_list("label")).alias("sample")).select(
        total.alias("n_unmapped"), "sample"
    )


def rate_all_rows(raw: DataFrame) -> DataFrame:
    """(department, rate) counting every row with a numeric CGPA, package or not."""
    fx = placement_facts(clean_placements(raw, require_package=False), ["department"])
    return rate_by_department(fx)
