"""Keyword question answering over whole tables of questions.

A question is free text such as "placement rate for CSE" or "top 5 skills".
Answering one is a pure function of its text and of the metrics, and the
same texts recur very often, so every step below works on the *distinct*
texts and only the final result is joined back to the question ids.

Steps:

* :func:`classify` labels each text with at most one intent per domain
  (placement, exam, faculty) and the list length ``n`` of list intents.
* :func:`tag_departments` finds the longest known department named as a
  whole word, by an equi-join between the words of the text and the first words
  of the names (no pairwise matching of texts and names).
* :func:`lookup` fetches the values each intent asks for: a department's or
  the overall value, or the first ``n`` entries of a ranking.
* :func:`answer` gathers the facts of each text into one status and text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import exams, faculty, placements
from campus_analytics.operators.names import tidy
from campus_analytics.operators.ranking import number_rows

# Intent rules: per domain, in priority order, the intent and the substrings
# of the lower-cased text that trigger it. For avg_rating both groups must
# occur. List intents carry their default length.
DOMAINS = ("placement", "exam", "faculty")


@dataclass(frozen=True)
class Intent:
    domain: str
    name: str
    triggers: tuple[str, ...]
    also: tuple[str, ...] = ()
    default_n: int | None = None


INTENTS = (
    Intent("placement", "placement_rate", ("placement rate",)),
    Intent("placement", "avg_package", ("average package", "avg package", "average salary")),
    Intent("placement", "top_companies", ("top companies", "recruiters"), default_n=5),
    Intent("placement", "top_skills", ("top skills", "demand skills"), default_n=5),
    Intent("exam", "avg_mark", ("average mark", "avg mark")),
    Intent("exam", "top_subjects", ("top subject",), default_n=3),
    Intent("faculty", "avg_rating", ("average rating", "avg rating"), ("faculty", "teaching")),
    Intent("faculty", "top_faculty", ("top faculty",), default_n=3),
    Intent("faculty", "top_courses", ("top course",), default_n=3),
)

LIST_INTENTS = tuple(i.name for i in INTENTS if i.default_n is not None)
SINGLE_INTENTS = tuple(i.name for i in INTENTS if i.default_n is None)

# Most subjects a top_subjects answer lists, however many are asked for.
MAX_TOP_SUBJECTS = 5

# Ranks per block: a list and its entries meet block by block.
RANKS_PER_BLOCK = 1000

# Longer lists than any ranking has are read as this length.
LONGEST_LIST = 2**31 - 1

_TOP_N = r"(?U)top\s+([0-9]+)"


def join_on_text(left: DataFrame, right: DataFrame, text_col: str = "question",
                 how: str = "left") -> DataFrame:
    """Join ``right`` to ``left`` on the text column, nulls matching nulls.

    The right side's copy of the text is renamed first, so that both sides
    may derive from the same table without ambiguity; it is dropped after.
    """
    r = right.withColumnRenamed(text_col, "_text")
    return left.join(r, left[text_col].eqNullSafe(r["_text"]), how).drop("_text")


def is_blank(question: Column) -> Column:
    return question.isNull() | (X.strip(question) == "")


def _any_substring(text: Column, subs: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for s in subs:
        cond = cond | text.contains(s)
    return cond


def classify_text(texts: DataFrame, text_col: str = "question") -> DataFrame:
    """(text_col, domain, intent, n) for each non-blank text and domain it matches."""
    q = F.col(text_col)
    lower = F.lower(q)
    first_n = F.regexp_extract(lower, _TOP_N, 1)
    reduced = F.regexp_replace(lower, _TOP_N, "top")
    entries = []
    for domain in DOMAINS:
        chosen = None
        for it in (i for i in INTENTS if i.domain == domain):
            cond = _any_substring(reduced, it.triggers)
            if it.also:
                cond = cond & _any_substring(reduced, it.also)
            if it.default_n is None:
                n = F.lit(None).cast("int")
            else:
                asked = F.coalesce(F.least(first_n.try_cast("bigint"), F.lit(LONGEST_LIST)), F.lit(LONGEST_LIST))
                n = F.when(first_n != "", asked.cast("int")).otherwise(F.lit(it.default_n))
            value = F.struct(F.lit(domain).alias("domain"), F.lit(it.name).alias("intent"),
                             n.alias("n"))
            chosen = F.when(cond, value) if chosen is None else chosen.when(cond, value)
        entries.append(chosen)
    matched = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (
        texts.filter(~is_blank(q))
        .select(q.alias(text_col), F.explode(matched).alias("m"))
        .select(text_col, "m.domain", "m.intent", "m.n")
    )


def classify(questions: DataFrame) -> DataFrame:
    """(question_id, domain, intent, n): intents of every question."""
    texts = questions.select("question").distinct()
    labels = classify_text(texts)
    return questions.join(labels, "question").select("question_id", "domain", "intent", "n")


# Department tagging --------------------------------------------------------

# Letters, digits and the underscore make words; a name must begin and end where words do.
_WORD = r"[\p{L}\p{Nd}_]"
_RUNS = _WORD + r"+|[^\p{L}\p{Nd}_]+"


def _runs(text: Column) -> Column:
    """The different runs of word characters and of other characters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_RUNS), F.lit(0)))


def _index_run(name: Column) -> Column:
    """The run a name is filed under: its first word or, without any, all of it.

    Every text that names it has this run, whole.
    """
    word = F.regexp_extract(name, _WORD + "+", 0)
    return F.when(word != "", word).otherwise(name)


def _whole_word_pattern(name: Column) -> Column:
    """Regular expression that finds ``name`` where it has a word boundary on either side."""
    literal = F.concat(F.lit("\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    before = F.when(name.rlike("^" + _WORD), f"(?<!{_WORD})").otherwise(f"(?<={_WORD})")
    after = F.when(name.rlike(_WORD + "\\z"), f"(?!{_WORD})").otherwise(f"(?={_WORD})")
    return F.concat(before, literal, after)


def tag_text(texts: DataFrame, departments: DataFrame, text_col: str = "question") -> DataFrame:
    """(text_col, department): the longest known department each text names, or null.

    ``departments`` holds upper-cased names in a ``department`` column. Ties
    between equally long names go to the smallest in binary order. Names are
    indexed by their first word and joined to the words of the texts; only names
    found so are looked for, so the length of other names costs nothing.
    """
    department = F.col("department")
    names = departments.filter(X.non_blank("department")).select("department").distinct().select(
        "department", _index_run(department).alias("_run"), _whole_word_pattern(department).alias("_pattern"))
    upper = F.upper(F.col(text_col))
    runs = texts.filter(F.col(text_col).isNotNull()).select(
        F.col(text_col), upper.alias("_upper"), F.explode(_runs(upper)).alias("_run"))
    hits = runs.join(names, "_run").where(F.regexp_like("_upper", F.col("_pattern")))
    best = hits.groupBy(text_col).agg(
        F.min_by("department", F.struct(-F.length("department"), F.col("department")))
        .alias("department")
    )
    return join_on_text(texts, best, text_col).select(text_col, "department")


def tag_departments(questions: DataFrame, departments: DataFrame) -> DataFrame:
    """(question_id, department) for every question; null when none is named."""
    texts = questions.select("question").distinct()
    tags = tag_text(texts, departments)
    return join_on_text(questions, tags).select("question_id", "department")


# Metric lookup -------------------------------------------------------------

@dataclass(frozen=True)
class Sources:
    """Per-table fact summaries, each holding the sets lookups need.

    ``rankings`` are their :func:`list_entries`, if those have been numbered before.
    """

    exam: DataFrame
    placement: DataFrame
    faculty: DataFrame
    rankings: DataFrame | None = None


def single_values(src: Sources) -> DataFrame:
    """(intent, dept_key, value): department values by upper-cased name, and overall values.

    ``dept_key`` is null for the overall value. When several spellings share
    an upper-cased name, the smallest spelling's value is used.
    """
    by_dept = [
        ("placement_rate",
         placements.rate_by_department(src.placement).select(
             "department", (F.col("rate") * 100).alias("value"))),
        ("avg_package",
         placements.package_by_department(src.placement).select(
             "department", F.col("avg_package").alias("value"))),
        ("avg_mark",
         exams.marks_by_department(src.exam).select(
             "department", F.col("avg_mark").alias("value"))),
        ("avg_rating",
         faculty.rating_by_department(src.faculty).select(
             "department", F.col("avg_rating").alias("value"))),
    ]
    overall = [
        ("placement_rate",
         placements.overall_rate(src.placement).select(
             (F.col("n_placed") * 100.0 / F.col("n")).alias("value"))),
        ("avg_package", placements.overall_avg_package(src.placement).select(
            F.col("avg_package").alias("value"))),
        ("avg_mark", exams.overall_avg_mark(src.exam).select(F.col("avg_mark").alias("value"))),
        ("avg_rating", faculty.overall_avg_rating(src.faculty).select(
            F.col("avg_rating").alias("value"))),
    ]
    parts = []
    for intent, df in by_dept:
        parts.append(
            df.groupBy(F.upper("department").alias("dept_key"))
            .agg(F.min_by("value", F.col("department")).alias("value"))
            .select(F.lit(intent).alias("intent"), "dept_key", "value")
        )
    for intent, df in overall:
        parts.append(df.select(F.lit(intent).alias("intent"),
                               F.lit(None).cast("string").alias("dept_key"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_entries(src: Sources) -> DataFrame:
    """(intent, rank, key, value): all entries of each ranking.

    Subjects keep the rank of the unrounded means; all others are ranked by value.
    """
    subjects = exams.top_subjects(src.exam, MAX_TOP_SUBJECTS)
    sources = {
        "top_companies": (placements.company_counts(src.placement), "company", "n", F.col("n")),
        "top_skills": (placements.skill_counts(src.placement), "skill", "n", F.col("n")),
        "top_subjects": (subjects, "subject", "avg_mark", -F.col("rank")),
        "top_faculty": (faculty.rating_by_faculty(src.faculty), "faculty", "avg_rating", F.col("avg_rating")),
        "top_courses": (faculty.rating_by_course(src.faculty), "course", "avg_rating", F.col("avg_rating")),
    }
    entries = reduce(DataFrame.unionByName, [
        df.select(F.lit(intent).alias("intent"), F.col(key).cast("string").alias("key"),
                  F.col(value).cast("double").alias("value"), order.cast("double").alias("order"))
        for intent, (df, key, value, order) in sources.items()])
    numbered = number_rows(entries, F.col("intent"), F.col("order").desc(), F.col("key"))
    first = numbered.groupBy("intent").agg(F.min("position").alias("first"))
    return numbered.join(first, "intent").select(
        "intent", (F.col("position") - F.col("first") + 1).cast("int").alias("rank"), "key", "value")


LOOKUP_COLUMNS = ("domain", "intent", "key", "value", "rank", "status")


def lookup_text(labels: DataFrame, tags: DataFrame, src: Sources,
                text_col: str = "question") -> DataFrame:
    """(text_col, domain, intent, key, value, rank, status) per classified text.

    ``labels`` comes from :func:`classify_text` and ``tags`` from
    :func:`tag_text`, both keyed by the text.
    """
    tagged = join_on_text(labels, tags, text_col).select(
        text_col, "domain", "intent", "n", F.col("department").alias("d")
    )

    singles = tagged.filter(F.col("intent").isin(*SINGLE_INTENTS))
    values = single_values(src)
    found = singles.join(
        values,
        (singles["intent"] == values["intent"]) & singles["d"].eqNullSafe(values["dept_key"]),
        "left",
    )
    single_rows = found.select(
        singles[text_col], "domain", singles["intent"],
        F.col("d").alias("key"),
        F.col("value"),
        F.lit(None).cast("int").alias("rank"),
        F.when(values["intent"].isNotNull(), "ok")
        .when(F.col("d").isNotNull(), "not_found")
        .otherwise("unavailable").alias("status"),
    )

    lists = tagged.filter(F.col("intent").isin(*LIST_INTENTS)).select(
        text_col, "domain", "intent", "n"
    )
    entries = list_entries(src) if src.rankings is None else src.rankings
    lists = lists.join(entries.groupBy("intent").agg(F.max("rank").alias("size")), "intent", "left")
    block = lambda rank: F.floor((rank - 1) / RANKS_PER_BLOCK)
    wanted = lists.filter("n > 0 and size is not null").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), block(F.least("n", "size")))))
    matched = wanted.join(entries.withColumn("block", block(F.col("rank"))), ["intent", "block"]).filter("rank <= n")
    list_rows = matched.select(text_col, "domain", "intent", "key", "value", "rank", F.lit("ok").alias("status"))
    without = lists.filter("size is null").select(
        text_col, "domain", "intent", F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("int").alias("rank"), F.lit("unavailable").alias("status"))
    list_rows = list_rows.unionByName(without)
    return single_rows.unionByName(list_rows)


# Answers -------------------------------------------------------------------

_UNIT_TEXT = {
    "placement_rate": ("placement rate", "percent"),
    "avg_package": ("average package", "lpa"),
    "avg_mark": ("average mark", "two"),
    "avg_rating": ("average teaching rating", "two"),
}
_LIST_TEXT = {
    "top_companies": ("top companies", "count"),
    "top_skills": ("top skills", "count"),
    "top_subjects": ("top subjects", "one"),
    "top_faculty": ("top faculty", "one"),
    "top_courses": ("top courses", "one"),
}


def _single_fragment(intent: Column, key: Column, value: Column) -> Column:
    where = F.when(key.isNotNull(), F.concat(F.lit(" for "), key)).otherwise(F.lit(" overall"))
    expr = None
    for name, (label, unit) in _UNIT_TEXT.items():
        if unit == "percent":
            shown = X.percent_text(value, 1)
        elif unit == "lpa":
            shown = F.concat(X.fixed_text(value, 2), F.lit(" LPA"))
        else:
            shown = X.fixed_text(value, 2)
        text = F.concat(F.lit(label), where, F.lit(": "), shown)
        expr = F.when(intent == name, text) if expr is None else expr.when(intent == name, text)
    return expr


def _list_member(intent: Column, key: Column, value: Column) -> Column:
    one = F.concat(key, F.lit(" ("), X.fixed_text(value, 1), F.lit(")"))
    count = F.concat(key, F.lit(" ("), value.cast("long").cast("string"), F.lit(")"))
    return F.when(intent.isin("top_companies", "top_skills"), count).otherwise(one)


def _list_label(intent: Column) -> Column:
    expr = None
    for name, (label, _) in _LIST_TEXT.items():
        expr = F.when(intent == name, F.lit(label)) if expr is None else expr.when(
            intent == name, F.lit(label))
    return expr


def _intent_order(intent: Column) -> Column:
    names = [i.name for i in INTENTS]
    return F.array_position(F.array(*[F.lit(n) for n in names]), intent)


def answer_text(lookups: DataFrame, texts: DataFrame, text_col: str = "question") -> DataFrame:
    """(text_col, status, answer) for every text of ``texts``.

    An answer is one text, so a list has to fit in it: who asks for the top
    900,000,000 recruiters gets all there are in one string.
    """
    blank = is_blank(F.col(text_col))
    # One fragment per (text, intent): list members joined in rank order.
    per_intent = lookups.groupBy(text_col, "domain", "intent").agg(
        F.max(F.when(F.col("status") == "not_found", 1).otherwise(0)).alias("nf"),
        F.max(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok"),
        F.max(F.when(F.col("status") == "unavailable", 1).otherwise(0)).alias("na"),
        F.first(F.when(F.col("rank").isNull(), F.col("key")), ignorenulls=True).alias("skey"),
        F.first(F.when(F.col("rank").isNull(), F.col("value")), ignorenulls=True).alias("svalue"),
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct(
            F.col("rank"), _list_member(F.col("intent"), F.col("key"), F.col("value"))
            .alias("member"))))).alias("members"),
    )
    intent = F.col("intent")
    is_list = intent.isin(*LIST_INTENTS)
    fragment = (
        F.when(is_list & (F.col("ok") == 1),
               F.concat(_list_label(intent), F.lit(": "),
                        F.array_join(F.transform("members", lambda m: m["member"]), ", ")))
        .when(is_list & (F.col("na") == 1),
              F.concat(_list_label(intent), F.lit(": not available")))
        .when(F.col("ok") == 1, _single_fragment(intent, F.col("skey"), F.col("svalue")))
    )
    missing = F.when(F.col("nf") == 1, F.concat(
        F.lit("no "), F.lower(F.regexp_replace(intent, "_", " ")), F.lit(" for "), F.col("skey")))
    domain_order = F.array_position(F.array(*[F.lit(d) for d in DOMAINS]), F.col("domain"))
    per_text = per_intent.select(
        text_col, "nf", "ok",
        F.struct(domain_order.alias("d"), _intent_order(intent).alias("i"),
                 fragment.alias("text")).alias("frag"),
        F.struct(domain_order.alias("d"), _intent_order(intent).alias("i"),
                 missing.alias("text")).alias("miss"),
    ).groupBy(text_col).agg(
        F.max("nf").alias("nf"), F.max("ok").alias("ok"),
        F.array_sort(F.collect_list("frag")).alias("frags"),
        F.array_sort(F.collect_list("miss")).alias("misses"),
    )
    joined = join_on_text(texts, per_text, text_col)
    frags = F.array_join(F.transform(F.filter("frags", lambda f: f["text"].isNotNull()),
                                     lambda f: f["text"]), "; ")
    misses = F.array_join(F.transform(F.filter("misses", lambda f: f["text"].isNotNull()),
                                      lambda f: f["text"]), "; ")
    status = (
        F.when(blank, "invalid")
        .when(F.col("nf") == 1, "not_found")
        .when(F.col("ok") == 1, "ok")
        .otherwise("no_match")
    )
    answer = (
        F.when(blank, F.lit("Please ask a question."))
        .when(F.col("nf") == 1, F.concat(F.lit("No data found: "), misses, F.lit(".")))
        .when(F.col("ok") == 1, F.concat(frags, F.lit(".")))
        .otherwise(F.lit("No matching data for this question."))
    )
    return joined.select(text_col, status.alias("status"), answer.alias("answer"))


def answer_texts(texts: DataFrame, departments: DataFrame, src: Sources) -> DataFrame:
    """(question, status, answer) for every row of ``texts``, which must be different."""
    lookups = lookup_text(classify_text(texts), tag_text(texts, departments), src)
    return answer_text(lookups, texts)


def answer_all(questions: DataFrame, departments: DataFrame, src: Sources) -> DataFrame:
    """(question_id, status, answer) for every question row."""
    answers = answer_texts(questions.select("question").distinct(), departments, src)
    return join_on_text(questions, answers).select("question_id", "status", "answer")


def unanswered(questions: DataFrame, departments: DataFrame, src: Sources) -> DataFrame:
    """(question, n_asked, n_not_found, n_no_match, last_asked): texts that some asking got no answer to.

    Texts are compared in lower case and with tidied white space. ``n_asked`` also counts
    askings that were answered, since an extra space can hide a trigger phrase. Blank
    questions are left out. Askings are counted per text before anything is joined.
    """
    asked = questions.where(~is_blank(F.col("question"))).groupBy("question").agg(
        F.count(F.lit(1)).alias("n"), F.max("asked_at").alias("last"))
    status = answer_texts(asked.select("question"), departments, src).select("question", "status")
    rows = join_on_text(asked, status).withColumn("question", F.lower(tidy(F.col("question"))))
    failed = F.col("status").isin("not_found", "no_match")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    return rows.groupBy("question").agg(
        count(F.lit(True)).alias("n_asked"), count(F.col("status") == "not_found").alias("n_not_found"),
        count(F.col("status") == "no_match").alias("n_no_match"), F.max(F.when(failed, F.col("last"))).alias("last_asked"),
    ).where("n_not_found + n_no_match > 0")


def lookup_all(questions: DataFrame, departments: DataFrame, src: Sources) -> DataFrame:
    """(question_id, domain, intent, key, value, rank, status) for every question."""
    texts = questions.select("question").distinct()
    lookups = lookup_text(classify_text(texts), tag_text(texts, departments), src)
    return questions.join(lookups, "question").select("question_id", *LOOKUP_COLUMNS)
