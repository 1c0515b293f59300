"""Quality measures, personal data, URL rules, language and fingerprints on rows made for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from corpus_rows import documents, odd_texts
from shelfwise.llm import language, merkle, mixing, pii, quality_rules, url_filter
from shelfwise.llm.frames import read


def test_quality_measures(spark):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in quality_rules.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = text.encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for k in range(at, at + 3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        row = rows[i]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(again), len(lines) - len(set(lines)))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text) and row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert quality_rules.judge(documents(spark, [])).count() == 0


def test_repeated_words_despite_equal_hashes(spark, monkeypatch):
    # Hashes that leave only a few different values make almost all runs look alike.
    full = F.xxhash64
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *c: F.shiftleft(full(*c) % 3, 40))
    rng = random.Random(7)
    texts = [rng.choices("abcdefgh", k=rng.randint(0, 60)) for _ in range(80)]
    rows = documents(spark, [" ".join(t) for t in texts]).select("doc_id", quality_rules.repeated_words(F.split("text", " ")).alias("n")).orderBy("doc_id").collect()
    for words, row in zip(texts, rows):
        runs = Counter(zip(words, words[1:], words[2:]))
        assert row["n"] == len({k for at in range(len(words) - 2) if runs[tuple(words[at : at + 3])] > 1 for k in range(at, at + 3)})


def test_quality_agrees_with_labels(spark):
    root = data_root("sf0.01")
    judged = quality_rules.judge(read(spark, root, "documents")).filter("not base_failed").select("doc_id", "kept")
    right = judged.join(read(spark, root, "labels"), "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("junk, shouted", [(4, 0), (10, 4), (24, 10), (60, 2)])
def test_junk_is_clearly_bad_whatever_its_share(spark, junk, shouted):
    # Made-up words; the junk is deliberately full of symbols or exclamation marks.
    rng = random.Random(junk)

    def text(form):
        return " ".join(form("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))) for _ in range(80)) + "."

    texts = [text(lambda w: w + "***") for _ in range(junk)] + [text(lambda w: w.upper() + "!!") for _ in range(shouted)]
    texts += [text(str) for _ in range(200 - len(texts))]
    quality = [r["quality"] for r in quality_rules.judge(documents(spark, texts)).orderBy("doc_id").collect()]
    assert max(quality[: junk + shouted]) < 0.1 and min(quality[junk + shouted :]) > 0.9


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), k, m.end(), name) for k, (name, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, text) if ok(m[0])]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_personal_data(spark):
    # All numbers and addresses here are made up for the test.
    rng = random.Random(4)
    parts = ["1", "23", "255", ".", ".", "@", "a", "b.c", "_", "-", " ", "+1", "4111111111111111", "é", "(", "999", "+", "x@y.de", "\U0001f600", "0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(600)] + odd_texts(n=5)
    rows = {r["doc_id"]: r for r in pii.report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["base_sha256"] == hashlib.sha256(base_spans(text or "").encode()).hexdigest(), text


def test_checksums_and_context_confirm_other_spans(spark):
    # Made-up account, key and phone numbers.
    texts = ["iban GB82 WEST 1234 5698 7654 32 ok", "iban GB83 WEST 1234 5698 7654 32 ok", "call 030 123 4567", "row 030 123 4567", 'token = "' + "0a1b2c3d" * 5 + '"', "0a1b2c3d" * 5, None]
    masked = [r["text"] for r in pii.mask(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["iban [IBAN] ok", texts[1], "call [LOCAL_PHONE]", texts[3], 'token = "[SECRET]"', texts[5], None]


def test_account_numbers_end_where_their_country_says(spark):
    # Account numbers from public format examples, in made-up sentences.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    after = ["", " BIC X", " BANK", " 12", " A1 B2", ", 2024"]
    texts = [f"to {n}{a}" for n in numbers for a in after] + ["ID23 BE68539007547034 BIC"]
    masked = [r["text"] for r in pii.mask(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked == [f"to [IBAN]{a}" for _ in numbers for a in after] + ["ID23 [IBAN] BIC"]


def test_url_rules_and_list(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
        "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"), "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "https://www.bad.example.com/p.html?x=1": ("www.bad.example.com", "/p.html", None, "block"), "https://bad.example.com/q": ("bad.example.com", "/q", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, block string")
    listed = spark.createDataFrame([("bad.example.com/p",), ("bad.example.com/p",), (None,)], "url string")
    rows = url_filter.judge(pages, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(cases.values())
    assert {r["verdict"] for r in url_filter.judge(pages, listed.limit(0)).filter("rule is null").collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), listed).count() == 0


@pytest.mark.parametrize("most", [1, 1 << 20])
def test_listed_pages_among_others_of_their_host(spark, monkeypatch, most):
    # Every host has listed and other pages, so only the list can tell them apart, also when its filter is full.
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", most)
    rng = random.Random(8)
    urls = [f"https://{'www.' * rng.randint(0, 1)}h{rng.randrange(20)}.example.com/p{rng.randrange(3000)}{rng.choice(['', '/', '.html', '?a=1', '#x'])}" for _ in range(4000)]
    short = [re.sub(r"^https://(www\.)?|[?#].*$|/$|\.html$", "", u) for u in urls]
    listed = set(rng.sample(sorted(set(short)), 900)) | {f"elsewhere.example.com/{i}" for i in range(2000)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(pages, spark.createDataFrame([(u,) for u in listed], "url string")).collect()
    assert len(rows) == len(urls) and all((r["verdict"] == "block") == (short[r["page_id"]] in listed) for r in rows)


def test_filter_rules_out_most_pages_at_any_size(spark):
    for n in (40, 40_000):
        listed = spark.range(n).selectExpr("concat('a/', id) AS url")
        blocks = url_filter.filter_size(listed).scalar()
        block, bits = url_filter._place(F.concat(F.lit("b/"), "id"), blocks)
        other = spark.range(20_000).select(block.alias("block"), bits.alias("own"))
        passed = other.join(url_filter.bloom_filter(listed, blocks), "block").filter("bits & own = own").count()
        assert passed < 600


def test_language_of_held_out_documents(spark):
    docs = read(spark, data_root("sf0.01"), "documents")
    model = language.fit(docs.filter(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs.filter(language.held_out(F.col("doc_id"))), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r["doc_id"]: r for r in language.identify(documents(spark, [None, "", "12 ###", "日本"]), model).collect()}
    assert [odd[i]["lang_pred"] == "und" for i in range(4)] == [True, True, True, False]
    assert model.word_score("unseenword") is not None and set(map(len, model.grams)) == {1, 2, 3, 4, 5}


def test_unlearned_languages_are_left_out(spark):
    # Made-up sentences; the Chinese-like texts are random characters.
    rng = random.Random(2)
    learned = read(spark, data_root("sf0.01"), "documents").filter("doc_id % 4 = 0").select("doc_id", "text", "lang", "source", "n_chars")
    russian = "Сегодня мы пошли в парк и долго гуляли потому что погода была очень хорошая и никто не хотел идти домой до вечера"
    greek = "Σήμερα πήγαμε στο πάρκο και περπατήσαμε πολύ γιατί ο καιρός ήταν καλός και κανείς δεν ήθελε να γυρίσει σπίτι νωρίς"
    polish = "Dzisiaj poszliśmy do parku i długo spacerowaliśmy, ponieważ pogoda była bardzo dobra i nikt nie chciał wracać do domu"
    chinese = ["".join(rng.choices([chr(0x4E00 + i) for i in range(300)], k=200)) for _ in range(30)]

    def kept(texts, lang, also):
        more = documents(spark, texts, lang=lang).withColumn("doc_id", -1 - F.col("doc_id"))
        rows = corpus_pipeline.known_language(spark, also.union(more), "").filter("doc_id < 0").collect()
        return {r["lang"] for r in rows}, len(rows)

    assert kept([russian, greek, polish, chinese[0]], None, learned) == (set(), 0)
    assert kept(chinese, "zh", learned) == ({"zh"}, len(chinese))


def test_rare_language_is_learned_from_all_its_texts(spark, monkeypatch):
    # Made-up words of two alphabets; one language has 4 of 1,004 texts and the sample takes a fiftieth of all.
    rng = random.Random(3)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(50))

    common, rare = [text("abcdefgh") for _ in range(1000)], [text("efghijkl") for _ in range(4)]
    monkeypatch.setattr(language, "SAMPLE_CHARS", sum(map(len, common)) // 50)
    labelled = documents(spark, common).union(documents(spark, rare, lang="xx").withColumn("doc_id", F.col("doc_id") + 1000))
    model = language.fit(labelled)
    assert model.languages == ["en", "xx"] and math.isclose(math.exp(model.priors[1]), 4 / 1004)
    assert [lang for lang, _ in model.predict([text("abcdefgh"), text("efghijkl")])] == ["en", "xx"]
    assert language.shared_out({"a": 100, "b": 3, "c": 20}, 60) == {"a": 37, "b": 3, "c": 20}


def branches(text):
    """Every branch of a text's tree, written out in full instead of hashed."""
    phrase = re.compile(merkle.PHRASES.replace(r"\z", r"\Z"))
    sections = [tuple(tuple(phrase.findall(line.encode().decode("latin-1"))) for line in s.split("\n")) for s in text.split("\n\n")]
    found = {("phrase", x) for s in sections for p in s for x in p} | {("paragraph", p) for s in sections if len(s) > 1 for p in s}
    return found | {("section", s) for s in sections if len(sections) > 1}


def test_fingerprints_of_edits(spark):
    texts = odd_texts() + ["a line\nof two\n\nand more", "a line\nof two\n\nand less"]
    rows = {r["doc_id"]: r for r in merkle.compare_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, (text, following) in enumerate(zip(plain, plain[1:] + plain[:1])):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited"] == edited and rows[i]["n_chars"] == len(text)
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (text == edited)
        for other, near in ((edited, "near_edited"), (following, "near_next")):
            own, others = branches(text), branches(other)
            assert math.isclose(rows[i][near], len(own & others) / len(own | others) if own | others else 1)
    assert merkle.compare_edits(documents(spark, [])).count() == 0


def test_half_edited_texts_are_alike_in_any_script(spark):
    # Random characters made up for the test, without line ends or punctuation.
    rng = random.Random(6)
    scripts = [[chr(0x4E00 + i) for i in range(2000)], [*map(chr, range(0x430, 0x450)), " "], [*"abcdfghijklmnopqrtuvwxyz "]]
    texts = ["".join(rng.choices(letters, k=400)) for letters in scripts for _ in range(20)]
    rows = merkle.compare_edits(documents(spark, texts)).collect()
    assert all(r["near_edited"] > 0.15 and r["near_edited"] > 2 * r["near_next"] for r in rows)


def test_differing_branches_locate_an_edit(spark):
    frame = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nX")], "a string, b string")
    assert frame.select(merkle.differing_paragraphs(merkle.tree(F.col("a")), merkle.tree(F.col("b")))).first()[0] == [(1, 1)]


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randint(0, 900)) for _ in range(240)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 10 < 6, "a").when(F.col("doc_id") % 10 < 9, "b"))
    rows = mixing.taken(docs).toPandas()
    assert rows.equals(mixing.taken(docs).toPandas()) or rows.sort_values("doc_id").taken.tolist() == mixing.taken(docs).toPandas().sort_values("doc_id").taken.tolist()
    assert (rows["taken"] <= 3 * rows["size"]).all() and rows["size"].sum() == sum(len(t.split()) for t in texts)
    for target, own in rows.groupby("target"):
        assert abs(own["taken"].sum() - target) <= 0.03 * target
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r["text"].split()) for r in mixed) == rows["taken"].sum()
    assert mixing.taken(documents(spark, [])).count() == 0 and mixing.taken(documents(spark, [None, " "])).count() == 2
