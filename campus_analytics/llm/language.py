"""The language of web pages from several kinds of evidence.

For every language, Bayes' rule adds up: how likely the page's text is under a
character model, how often pages of that language declare what this page
declares in its markup and have its address suffix, and how common the language
is on the page's host. Counts of a host are smoothed by those of its registered
domain, and those by all pages. All counts come from grouped aggregation over
all pages, which are counted under the language that their text suggests.

The character model knows every language of the documents, however rare, and is
fitted on at most ``SAMPLE`` documents of each.

Defined results for odd input: a page without text (null, empty or only markup)
is judged by the other evidence; a null url is an empty host; markup that
declares no known language is evidence of its own; without documents of known
language the result is null; repeated rows each get a row; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus_analytics.llm.tables import PAGES, documents, run_folder, stored
from campus_analytics.llm.url_filter import host_of, with_levels
from campus_analytics.sources.tables import read_table

SAMPLE = 1000       # documents of each language that the character model is fitted on
TABLE_BITS = 16     # hashed triples of bytes
TEXT_WEIGHT = 0.05  # triples of a text are far from independent
HOST_PAGES = 5.0    # pages that the level above counts for

_NOT_TEXT = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def _triples(text: str) -> np.ndarray:
    """Hashes of all triples of bytes of the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    triple = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return triple * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)


def fit_text_model(texts: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of hashed triples, a column per language.

    ``texts`` has text and lang; of each language a fixed sample of its different
    rows is used, those with the smallest hashes. Only hashes are ranked, and
    triples are counted in tasks, so no text reaches the driver. Before a common
    language is ranked, its number of texts tells below which hash about
    twice the sample lies, and only those hashes go on.
    """
    known = texts.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64("text", "lang").alias("hash"))
    hashes = stored(known.select("lang", "hash").distinct(), f"{run_folder(texts.sparkSession, 'language')}/hashes")
    sizes = hashes.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.col("hash") / 2.0 ** 64 + 0.5  # between 0 and 1, in the order of the hashes
    # A row per language is far smaller than the model, which has a column of 512 KB for each.
    low = hashes.join(F.broadcast(sizes), "lang").where(place * F.col("n") <= 2 * sample + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = low.withColumn("rank", rank).where(F.col("rank") <= sample)
    rows = known.join(F.broadcast(chosen.select("hash")), "hash", "left_semi").dropDuplicates(["hash"])

    def counted(of_language: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << TABLE_BITS, np.int64)
        for text in of_language["text"]:
            total += np.bincount(_triples(text), minlength=1 << TABLE_BITS)
        return pd.DataFrame({"lang": of_language["lang"].iloc[:1], "triples": [total.tobytes()]})

    found = sorted(rows.groupBy("lang").applyInPandas(counted, "lang string, triples binary").collect())
    counts = np.full((1 << TABLE_BITS, len(found)), 0.5)
    for i, row in enumerate(found):
        counts[:, i] += np.frombuffer(row["triples"], np.int64)
    return [row["lang"] for row in found], np.log(counts / counts.sum(axis=0))


def text_likelihoods(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Replace the column ``html`` of (page_id, html, ...) by ``text_likelihood``, an array by language."""
    languages, table = model
    schema = ", ".join(f"{n} {t}" for n, t in texts.dtypes if n != "html") + ", text_likelihood array<double>"
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [shared.value[_triples(html.unescape(_NOT_TEXT.sub(" ", page or "")))].sum(axis=0) * TEXT_WEIGHT
                    for page in batch["html"]]
            yield batch.drop(columns="html").assign(text_likelihood=sums)

    return texts.mapInPandas(scored, schema)


def _counts(rows: DataFrame, keys: list[str], n_languages: int, name: str) -> DataFrame:
    """Pages by text language for each key, as an array."""
    return rows.groupBy(*keys).agg(F.array(*[
        F.count_if(F.col("text_language") == i).cast("double") for i in range(n_languages)]).alias(name))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Rows (page_id, lang, probability, declared, text_lang) for pages of page_id, url and html."""
    languages, n = model[0], len(model[0])
    if not n:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            none.alias("declared"), none.alias("text_lang"))
    declared = F.lower(F.substring(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2})", 1), 1, 2))
    rows = with_levels(pages.select("page_id", host_of(F.col("url")).alias("host"), declared.alias("declared"), "html"))
    rows = rows.withColumn("declared", F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise(""))
    folder = run_folder(pages.sparkSession, "language")
    rows = text_likelihoods(rows.withColumn("page_id", F.col("page_id").cast("string")), model)
    rows = stored(rows.withColumn("text_language", F.array_position(
        "text_likelihood", F.array_max("text_likelihood")).cast("int") - 1), f"{folder}/pages")

    everywhere = [float(x) for x in (rows.agg(F.array(*[
        F.count_if(F.col("text_language") == i) for i in range(n)])).first()[0])]
    pages_in_all = sum(everywhere) + n
    shares = F.array(*[F.lit((x + 1) / pages_in_all) for x in everywhere])
    sizes = F.array(*[F.lit(x) for x in everywhere])

    # How often pages of a language have this declaration, or this suffix.
    for key in ("declared", "suffix"):
        seen = _counts(rows, [key], n, f"{key}_pages")
        rows = rows.join(seen, key)
    domains = _counts(rows, ["suffix", "domain"], n, "domain_pages")
    hosts = _counts(rows, ["suffix", "domain", "host"], n, "host_pages").join(domains, ["suffix", "domain"])
    rows = rows.join(hosts.drop("suffix", "domain"), "host")

    def likelihood(pages_with: str, i: Column) -> Column:
        return F.log((F.get(pages_with, i) + 0.5) / (F.get(sizes, i) + 1.0))

    def on_host(i: Column) -> Column:
        # The page itself does not count towards its own prior.
        own = (F.col("text_language") == i).cast("double")
        domain = (F.get("domain_pages", i) - own + HOST_PAGES * F.get(shares, i)) / (_total(F.col("domain_pages")) - 1 + HOST_PAGES)
        return (F.get("host_pages", i) - own + HOST_PAGES * domain) / (_total(F.col("host_pages")) - 1 + HOST_PAGES)

    fused = F.array(*[
        F.get("text_likelihood", F.lit(i)) + likelihood("declared_pages", F.lit(i)) + likelihood("suffix_pages", F.lit(i))
        + F.log(on_host(F.lit(i))) for i in range(n)])
    names = F.array(*map(F.lit, languages))
    best = F.array_max("fused")
    others = reduce(lambda a, b: a + b, [F.exp(F.get("fused", F.lit(i)) - best) for i in range(n)])
    return rows.withColumn("fused", fused).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.get(names, F.array_position("fused", best).cast("int") - 1).alias("lang"), (1 / others).alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"), F.get(names, F.col("text_language")).alias("text_lang"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    return identify(read_table(spark, data_dir, PAGES), fit_text_model(documents(spark, data_dir)))
