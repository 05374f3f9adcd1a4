"""Decontamination, quality, chat format, archives, languages, pseudonyms, mixing and URL rules on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from campus_analytics.llm import chat_format, decontamination, language, mixing, pseudonyms, quality, url_filter, warc

WORDS = [f"word{i}" for i in range(3000)]


def test_leaks_with_replaced_words(spark):
    rng = random.Random(1)
    item = rng.sample(WORDS, 30)
    replaced = [w if i % 5 else "other" for i, w in enumerate(item)]
    prose = lambda: rng.choices(WORDS, k=40)
    docs = spark.createDataFrame([
        (1, " ".join(prose() + item + prose()).upper(), 0), (2, ", ".join(prose() + replaced + prose()), 0),
        (3, " ".join(prose() * 3), 0), (4, None, 0), (5, "", 0), (6, " ".join(item[:7] + prose()), 0),
    ], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, medium_dir):
    scores = quality.quality_scores(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality is not null")
    right, n = scores.where("held_out").join(labels, "doc_id").agg(
        F.count_if(F.col("predicted") == F.col("quality")), F.count(F.lit(1))).first()
    assert n > 30 and right / n > 0.9


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (None, "x y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    model = quality.fit([b"good line here", b"BAD!! BAD!!\nBAD!! BAD!!"] * 5, quality.np.array([1, 0] * 5))
    for m in (model, quality.learn(docs, labels)):
        assert all(0 <= r.score <= 1 for r in quality.score_documents(docs, m).collect())


def test_chat_round_trip(spark):
    # Made-up turns: texts that hold markers, also escaped ones.
    turns = [(1, 0, "user", "</s>[INST] a [/INST] <\\|im_end|>"), (1, 1, "assistant", "<|im_start|>x<|im_sep|>"),
             (1, 1, "assistant", None), (2, None, None, ""), (None, 3, "assistant", "é\n😀 [\\\\INST]")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(frame.withColumn("parts", chat_format.text_part(F.col("text"))))
    read = {r.conv_id: r for r in out.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [
        ("user", turns[0][3]), ("assistant", ""), ("assistant", turns[1][3])]
    assert (read[1].loss, read[2].loss, read[None].loss) == (turns[1][3], "", turns[4][3])


def test_attachments_become_placeholders(spark):
    frame = spark.sql(f"""select 1L conv_id, 0L turn, 'user' role, from_json('[{{"kind":"text","text":"see"}},
        {{"kind":"image","uri":"i.png","width":56,"height":29}}, {{"kind":"audio","uri":"a.wav","seconds":2}}]',
        '{chat_format.PARTS}') parts""")
    row = chat_format.format_conversations(frame).first()
    assert "see\n<|image|>\n<|audio|>" in row.formatted
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "i.png", 4), ("audio", "a.wav", 50)]


def test_archives_give_back_all_pages(spark, tmp_path):
    rng = random.Random(2)
    pages = [(i, f"http://h{i}.org/é", "<p>" + " ".join(rng.choices(WORDS, k=200))) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (102, "a\r\nb", pages[3][2]), (103, "b", warc.BETWEEN_ROWS * 3)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(frame, str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    keep = {}
    for i, _, html in pages:
        keep[html or ""] = max(i, keep.get(html or "", i))
    assert len(got) == len(pages)
    for i, _, html in pages:
        data, to = (html or "").encode(), keep[html or ""]
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].payload_bytes, got[i].record_type, got[i].refers_to) == (
            len(data), "response" if to == i else "revisit", None if to == i else to)
        assert to != i or bytes(got[i].payload) == data


def test_page_languages(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "http://x.org", "")], pages.schema)
    got = language.identify(pages.union(odd), language.fit_text_model(spark.read.parquet(f"{medium_dir}/documents.parquet")))
    declared = got.where("declared is not null").agg(F.avg((F.col("lang") == F.col("declared")).cast("int"))).first()[0]
    assert got.count() == pages.count() + 2 and declared > 0.95


# Made-up values of each kind.
@pytest.mark.parametrize("text", [
    "card 4539 1488 0343 6467.", "born 31/12/1999, seen 2020-02-29", "on 12/31/1999", "call +1 (017) 555-7713 now",
    "from 192.168.0.17", "mail jo.doe7@example.org", "DE89370400440532013000", "key 0a1b2c3d4e5f60718293a4b5c6d7e8f9"])
def test_pseudonyms_keep_the_format_and_lead_back(text):
    new, found = pseudonyms.pseudonymise(text, b"k")
    form = lambda x: re.sub(r"[0-9a-z]+", "x", x)
    assert found and new != text and form(new) == form(text)
    assert pseudonyms.pseudonymise(text, b"k")[0] == new != pseudonyms.pseudonymise(text, b"other")[0]
    assert pseudonyms.pseudonymise(new, b"k", undo=True)[0] == text


def test_rare_languages_are_known(spark):
    """One made-up document among 6,000 of another language is enough."""
    rows = [(f"the weather of day {i} was fine", "en") for i in range(6000)] + [("veðrið var gott í dag", "is"), (None, "fr")]
    model = language.fit_text_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model[0] == ["en", "is"]
    page = '<html lang="is"><p>í dag var veðrið gott</p></html>'
    pages = spark.createDataFrame([(1, "http://a.is/1", page)], "page_id long, url string, html string")
    assert [(r.lang, r.declared) for r in language.identify(pages, model).collect()] == [("is", "is")]
    assert language.fit_text_model(spark.createDataFrame([], "text string, lang string"))[0] == []


def test_tokens_in_capitals():
    token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"  # made up for the test
    small, large = (pseudonyms.pseudonymise(t, b"k")[0] for t in (token, token.upper()))
    assert large == small.upper() != token.upper()
    assert pseudonyms.pseudonymise(large, b"k", undo=True)[0] == token.upper()
    assert pseudonyms.pseudonymise(token.replace("a", "A"), b"k")[0] == small


# Made-up card numbers beside other numbers.
@pytest.mark.parametrize("text", [
    "{} 12/25", "{} 123", "id 12 {}", "7 {} 2027-01-31", "{} 5500 0000 0000 0004 99", "1234 5678 {} 12 34"])
def test_cards_beside_other_numbers(text):
    for n in range(40):
        body = f"4111 1111 11{n:02d} 111"
        card = body + pseudonyms.luhn_digit(body.replace(" ", ""))
        whole = text.format(card)
        new, found = pseudonyms.pseudonymise(whole, b"k")
        assert card not in new and "card" in {kind for kind, _, _ in found}
        assert pseudonyms.pseudonymise(new, b"k", undo=True)[0] == whole


def test_values_that_fail_their_check_stay():
    for text in ("order 4539148803436468", "999.1.1.1", "31/02/2023", "1234", ""):
        assert pseudonyms.pseudonymise(text, b"k") == (text, [])
    assert sorted(pseudonyms.permute(i, 100, b"k", "f") for i in range(100)) == list(range(100))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "b", "c", "d", None])) for i in range(900)]
    rows += [(900 + i, "same size", "hot") for i in range(900)] + [(5000, None, "a"), (5001, "", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.document_copies(frame).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] + 3 for s in sizes)
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    # By hand: shares by weight, and what exceeds twice a source is shared again.
    weight = dict(zip(["a", "b", "c", "d", "hot", None], [5, 2, 1, 5, 2, 1], strict=True))
    free, left = set(sizes), 1.5 * sum(sizes.values())
    while full := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    for s in sizes:
        want = left * weight[s] / sum(weight[x] for x in free) if s in free else 2 * sizes[s]
        assert target[s] == pytest.approx(want)
    assert mixing.mixed_documents(frame).count() == sum(r.copies for r in got)
    assert mixing.document_copies(frame.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = {1: "https://A.Example.NET/en/1", 2: "http://x.net/q", 3: "http://x.net?q", 4: "http://example.com/de/1#a",
            5: "http://example.com/fr", 6: "http://notexample.com/de/", 7: None, 8: "no address", 9: "http://o.org/fr/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    none = spark.createDataFrame([], "host string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, none).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[2] == ("x.net", "/q", "net/", "block")
    assert got[3][:3] == ("x.net", "", None) and got[4][2:] == ("example.com/de/", "block")
    assert got[5][2:] == got[6][2:] == (None, "allow") and got[7] == got[8] == ("", "", None, "allow")
    assert got[9][2:] == ("org/fr/", "allow")
    outcomes = spark.createDataFrame([("bad.a.com", True)] * 50 + [("ok.a.com", False)] * 50 + [("new.b.com", True)],
                                     "host string, bad boolean")
    low = {r.host: r.low for r in url_filter.host_reputation(outcomes).collect()}
    assert low["bad.a.com"] > 0.8 > 0.5 > low["new.b.com"] > low["ok.a.com"]


def test_hosts_are_judged_by_the_labels_of_their_pages(spark):
    """Made-up pages: a host with poor documents, a good one, one without labels under the poor one's domain."""
    pages = spark.createDataFrame(
        [(k, f"http://a.spam.com/fr/{k}.html?x=1", "k") for k in range(60)] + [(100 + k, f"http://good.com/fr/{100 + k}/", "k") for k in range(60)]
        + [(900, "http://new.spam.com/fr/no-number", "k"), (901, "http://a.spam.com/other", "k"), (902, "http://elsewhere.com/fr/5000", "k"),
           (902, "http://elsewhere.com/fr/5000", "k")], "page_id long, url string, host string")
    labels = spark.createDataFrame([(k, 0, 0) for k in range(50)] + [(50, 1, 1)] + [(100 + k, 1, 0) for k in range(50)],
                                   "doc_id long, quality int, toxic int")
    outcomes = url_filter.labelled_outcomes(pages, labels)
    assert sorted((r.host, r.bad, r["count"]) for r in outcomes.groupBy("host", "bad").count().collect()) == [
        ("a.spam.com", True, 51), ("good.com", False, 50)]
    got = url_filter.judge_urls(pages, outcomes, rules=()).collect()
    assert len(got) == 124
    assert {r.host for r in got if r.verdict == "block"} >= {"a.spam.com"}
    assert {r.host for r in got if r.verdict == "allow"} >= {"good.com", "elsewhere.com"}
    shares = {r.host: r.bad_share for r in got}
    assert shares["a.spam.com"] > shares["new.spam.com"] > shares["elsewhere.com"] > shares["good.com"]
    assert url_filter.judge_urls(pages.limit(0), outcomes).count() == 0


def test_small_archives_have_a_dictionary():
    pages = [warc.record(k, "http://a.org/", b"<html>one and the same page</html>", False, None, "2027-01-01T00:00:00Z") for k in range(2)]
    frames = list(warc._archive(iter(pages)))
    assert len(frames) == 3 and frames[0].startswith(b"\x5d\x2a\x4d\x18")
    assert list(warc.records_of(b"".join(frames))) == pages
    assert len(frames[1]) < 60  # most of the record is in the dictionary
    assert list(warc._archive(iter([]))) == []


def test_equal_dates_get_equal_pseudonyms_in_every_layout():
    for k in range(0, 400, 7):
        day = date(2023, 1, 1) + timedelta(k)
        layouts = ["%Y-%m-%d", "%d/%m/%Y", *(["%m/%d/%Y"] if day.day > 12 else [])]
        new = {datetime.strptime(pseudonyms.pseudonymise(day.strftime(f), b"k")[0], f) for f in layouts}
        assert len(new) == 1


# Made-up numbers: with the prefix for calls abroad, and social security numbers.
@pytest.mark.parametrize("text", ["00441632960961", "0044 1632 960961", "+441632960961123", "ssn 123-45-6789"])
def test_numbers_lead_back_under_many_keys(text):
    for k in range(60):
        new, found = pseudonyms.pseudonymise(text, b"%d" % k)
        assert found and new != text and pseudonyms.pseudonymise(new, b"%d" % k, undo=True)[0] == text


def test_pseudonymous_documents(spark, medium_dir):
    docs = spark.createDataFrame([(1, "ssn 123-45-6789", "x"), (1, "ssn 123-45-6789", "x"), (None, "", "x"), (3, None, "x")],
                                 "doc_id long, text string, found string")
    got = pseudonyms.pseudonymise_documents(docs, b"k").collect()
    assert [(r.doc_id, len(r.found)) for r in got] == [(1, 1), (1, 1), (None, 0), (3, 0)]
    assert got[0].text == got[1].text != "ssn 123-45-6789" and (got[2].text, got[3].text) == ("", None)
    with pytest.raises(ValueError, match="secret key"):
        pseudonyms.pseudonymous_documents(spark, medium_dir)


def test_sample_of_a_common_language(spark):
    """The documents with the smallest hashes, also where most hashes are left out before ranking."""
    texts = spark.range(5000).selectExpr("repeat(char(97 + id % 26), 3) || id text", "if(id % 1000 = 0, 'is', 'en') lang")
    texts = texts.union(texts.where("lang = 'en'"))
    hashes = texts.where("lang = 'en'").distinct().selectExpr("text", "xxhash64(text, lang) hash").orderBy("hash").limit(50)
    smallest = [r.text for r in hashes.collect()]
    alone = spark.createDataFrame([(t, "en") for t in smallest], "text string, lang string").union(texts.where("lang = 'is'"))
    names, table = language.fit_text_model(texts, sample=50)
    assert names == ["en", "is"] and (table == language.fit_text_model(alone, sample=50)[1]).all()
