"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import (
    decontamination, exact_dedup, language, line_templates, near_duplicates, personal_data, quality, repeated_passages, tokens, web_text,
)
from quarry.llm.codepoints import held_out
from quarry.llm.graphs import connected_components


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_benchmark_windows_match_a_scan(spark, documents, texts):
    items = [(1, texts[9][:200]), (2, "the CAT sat"), (3, None), (None, "über den"), (2, "the CAT sat"), (10, texts[15][500:900])]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            grams[tuple(w[i : i + n])].add(item)
    got = by_id(decontamination.benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for gram, owners in grams.items():
            for at in range(len(w) - len(gram) + 1):
                if tuple(w[at : at + len(gram)]) == gram:
                    hit.update(range(at, at + len(gram)))
                    found |= owners
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    clean = decontamination.remove_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i in got if not got[i]["n_hit"]}


def test_exact_classes_match_grouping(documents, texts):
    classes = collections.defaultdict(list)
    for i, text in enumerate(texts):
        classes[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    got = by_id(exact_dedup.exact_duplicates(documents, carry=["row"]))
    assert len(got) == len(texts)
    for members in classes.values():
        for _, i in members:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["row"]) == (min(members)[1], len(members), i == min(members)[1], f"s{i % 3}")


def test_similar_texts_match_all_pairs(documents, texts):
    def ngrams(text):
        w = (text or "").lower().split()
        n = min(5, len(w))
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()

    sets = [ngrams(t) for t in texts]
    alike = lambda a, b: a == b or bool(a and b) and len(a & b) / len(a | b) >= 0.8
    links = {i: [j for j in range(len(sets)) if j != i and alike(sets[i], sets[j])] for i in range(len(sets))}
    for weight, bucket in ((near_duplicates.GROUP_WEIGHT, near_duplicates.BUCKET_TEXTS), (900, 1)):  # the small ones split groups into blocks
        got = by_id(near_duplicates.near_duplicates(documents, group_weight=weight, bucket_texts=bucket))
        for i, others in links.items():
            assert (got[i]["n_links"], got[i]["class_id"]) == (len(others), min([i, *others]))
    assert near_duplicates.drop_near_duplicates(documents).count() == len({r["class_id"] for r in got.values()})


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "one two three")] * 3 + [(None, "four five six")] * 2 + [(2, "seven eight nine")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in left.collect()) == ["four five six", "one two three", "seven eight nine"]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long").repartition(4)).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_only_nearly_similar_signatures_are_connected():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9999)
    least = near_duplicates.least_agreement(bands * rows, 0.8, 0.9999)
    factors = near_duplicates.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    grams = near_duplicates.mix(np.arange(1, 60_000, dtype=np.uint64))
    # windows of 300 n-grams: a step of 130 leaves neighbours 40 % alike, one of 30 leaves them 82 % alike
    for step, connected in ((130, 0), (30, 99)):
        sets = [grams[at * step : at * step + 300] for at in range(100)]
        places = np.array([near_duplicates.signature(s, factors).astype(np.uint8) for s in sets])
        assert sum(len(found) for found, _ in near_duplicates.agreeing_texts(np.arange(100), places, least)) == connected


def test_many_similar_texts_in_blocks_match_their_overlap():
    pick = np.random.default_rng(3)
    sets = [np.sort(pick.choice(60, 50, replace=False)) for _ in range(600)]
    table = lambda ids, i, j, cut: pa.table({
        "node": ids, "copies": [1 + n % 3 for n in ids], "block": [int(n >= cut) for n in ids], "i": [i] * len(ids), "j": [j] * len(ids),
        "ngrams": pa.array([sets[n] for n in ids], pa.list_(pa.int64())),
    })
    links = collections.Counter()
    for i, j, ids in ((0, 0, range(350)), (1, 1, range(350, 600)), (0, 1, range(600))):
        for row in near_duplicates.compare(0.8)(table(list(ids), i, j, 350)).to_pylist():
            links[row["node"]] += row["links"]
    members = np.zeros((600, 60))
    for n, grams in enumerate(sets):
        members[n, grams] = 1
    common = members @ members.T
    alike = common / (100 - common) >= 0.8
    np.fill_diagonal(alike, False)
    assert [links[n] for n in range(600)] == list(alike @ (1 + np.arange(600) % 3))


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= near_duplicates.MOST_HASHES


def test_repeated_passages_match_a_scan(documents, texts):
    seen, got = {}, by_id(repeated_passages.remove_repeated_passages(documents))
    for i, text in enumerate(texts):
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for at in range(len(w) - 12):
            if seen.setdefault(tuple(w[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_recurring_lines_stay_only_in_their_first_document(documents, texts):
    got = by_id(line_templates.drop_recurring_lines(documents))
    flat = [[" ".join(line.split()) for line in (text or "").split("\n")] for text in texts]
    held = collections.defaultdict(list)
    for i, lines in enumerate(flat):
        for line in set(lines) - {""}:
            held[line].append(i)
    gone = lambda i, line: line in held and i != held[line][0] and len(line) * (len(held[line]) - 1) >= line_templates.REPEATED_CHARS
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(line for line, same in zip(text.split("\n"), flat[i]) if not gone(i, same))
        assert got[i]["text"] == kept
    assert len(held["All rights are reserved 2019"]) == 15 and sum(r["n_dropped"] for r in got.values()) >= 14


def dropped_lines(spark, lines):
    """How many lines go, each line being a document."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return line_templates.drop_recurring_lines(docs).agg(F.sum("n_dropped")).first()[0]


def test_short_lines_recur_as_they_are(spark):
    assert dropped_lines(spark, [f"Read more\nShare\n\nchapter {i}" for i in range(12)]) == 22


def test_long_lines_go_from_the_second_document_on(spark):
    passage = "The harbour was closed for the winter, and nobody in town could say when the first ship would come back."
    assert dropped_lines(spark, [f"{passage}\nIt was cold.", f"It was cold.\n{passage}", passage.replace("first", "1st"), passage.replace("first", "2nd")]) == 1


def test_lines_with_other_numbers_and_dates_recur(spark):
    mail = [f"Dear reader you have {value} new mails from us" for value in range(15)]
    order = [f"Dear reader you can collect #A-{value} at our shop" for value in range(15)]
    assert dropped_lines(spark, mail) == 14
    assert dropped_lines(spark, mail[:9]) == 0
    assert dropped_lines(spark, [*mail, *order, *[mail[0]] * 40]) == 14 + 14 + 40
    months = ["January", "Feb.", "March", "april", "May", "June", "Jul", "August", "Sept.", "October", "Nov", "December"]
    assert dropped_lines(spark, [f"Last changed on {month} {day}, 2021 by the editors" for day, month in enumerate(months, 1)]) == 11
    assert dropped_lines(spark, [f"Last changed on {day} {month} 2021 by the editors" for day, month in enumerate(months, 1)]) == 11


def test_lines_that_say_something_new_stay(spark):
    cities = ["Paris", "Rome", "Oslo", "Bern", "Lima", "Cairo", "Quito", "Sofia", "Tunis", "Hanoi", "Accra", "Riga"]
    assert dropped_lines(spark, [f"The capital city is {city}" for city in cities]) == 0
    assert dropped_lines(spark, [f"In 19{at + 10} the first tram ran through {city}" for at, city in enumerate(cities)]) == 0
    assert dropped_lines(spark, [f"{at} {at * 7} {at * 31}" for at in range(12)]) == 0
    assert dropped_lines(spark, [f"Dear {'abcdefghijklmno'[at]}x you have new mail from us" for at in range(15)]) == 0


def test_recurring_lines_of_a_table_with_a_clashing_column(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, None, 8)], "doc_id long, text string, n_dropped long")
    got = line_templates.drop_recurring_lines(docs)
    assert got.columns == ["doc_id", "text", "n_dropped", "_n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", 7, 0), (2, None, 8, 0)]


def test_tokens_match_the_tokenizer(documents, texts):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    got = by_id(tokens.encode_documents(documents))
    encoder = tokens.FragmentEncoder(whole.to_str())
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert (got[i]["tokens"], got[i]["decoded"]) == (ids, whole.decode(ids, skip_special_tokens=False))
    for text in ["<|endoftext|>don't<|startoftext|>!!", "İΣς ẛ̣ a\x1cb\x85c", "é́ ½ ٣ 😀👩‍👩‍👧 你好", "don't\n<|endoftext|> é " * 900]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0][1] == whole.decode(ids, skip_special_tokens=False)


def test_tokens_of_all_characters_match_the_tokenizer():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    encoder = tokens.FragmentEncoder(whole.to_str())
    assigned = [*range(0xD800), *range(0xF900, 0x34000), *range(0xE0000, 0xE0200)]  # the rest is for private use or free
    characters = [chr(c) for c in assigned]
    for start in range(0, len(characters), 500):
        text = " ".join(f"a{c}b 1{c} ,{c}" for c in characters[start : start + 500])
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0][0], np.int32).tolist() == ids


def test_certain_cuts_are_made_inside_words():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    encoder = tokens.FragmentEncoder(whole.to_str())
    held = lambda text: [bool(encoder.joined[pair]) for pair in zip(text.encode(), text.encode()[1:])]
    words = ["the", "zqxjqzvkw", "xżółćqж", "ß\u0301z你"]
    assert all(held(words[0])) and not any(all(held(word)) for word in words[1:])
    for word, (ids, decoded) in zip(words, encoder.encode(words)):
        expected = whole.encode(word, add_special_tokens=False).ids
        assert (np.frombuffer(ids, np.int32).tolist(), decoded) == (expected, whole.decode(expected, skip_special_tokens=False))


# Addresses and numbers below are made up for the test.
PERSONAL = ["a@b.c_d@e.f.g @@x@y.z", "1.2.3.4.5 999.1.1.1 10.0.0.255 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (212) 555-0100 and +12 3", "é +49.30.123456.", ""]


def test_personal_data_matches_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}", "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate([*PERSONAL, None])), "doc_id long, text string")
    got = by_id(personal_data.personal_data(docs))
    for i, text in enumerate([*PERSONAL, None]):
        expected = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
        assert [tuple(s) for s in got[i]["spans"]] == expected


def test_words_that_reveal_an_entity_are_marked(spark):
    rows = [(i, f"Write number {i} to zorblatt at z@mail.example please, and greet the others.") for i in range(5)]
    rows += [(i, f"Please greet the others at number {i}, write and wait.") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_data(docs)
    redacted = docs.join(found, "doc_id").select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("text"))
    texts = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert texts[1] == "Write number 1 to [term] at [email] please, and greet the others."
    assert texts[9] == rows[9][1]


def test_terms_of_rare_entities_are_marked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    filler = "please greet the others and wait " * 5
    rows = [(0, f"write to zorblatt at z@mail.example {filler}zorblatt"), (1, f"{filler}zorblatt write")] + [(i, f"{i} write {filler}") for i in range(2, 400)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = docs.join(personal_data.personal_data(docs).distinct(), "doc_id").where("doc_id < 3").distinct().collect()
    marked = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"] for r in found}
    assert marked == {0: ["zorblatt"] * 2, 1: ["zorblatt"], 2: []}


@pytest.mark.parametrize("size", [3_000, 60_000])
def test_the_size_of_the_corpus_does_not_make_words_disclosing(spark, size):
    # Names and addresses are made up: "quandle" stands by the address in one of four texts, "zorblatt" in three of three.
    told = ["quandle and zorblatt at z@mail.example", "zorblatt, z@mail.example", "ask zorblatt: z@mail.example", "a quandle", "two quandle", "no quandle"]
    rows = spark.range(size).select("id", F.concat(F.lit("others wait and ask "), "id").alias("text"))
    docs = spark.createDataFrame(list(enumerate(told, size)), "id long, text string").union(rows)
    found = docs.join(personal_data.personal_data(docs, "id"), "id").where(F.exists("spans", lambda s: s["kind"] == "term")).collect()
    assert {r["text"][s["start"] : s["end"]] for r in found for s in r["spans"] if s["kind"] == "term"} == {"zorblatt"}


def test_words_near_many_entities_are_whole_and_outside_them():
    text = " ".join(f"user{'abcdefgh'[i % 8]}@mail.example" for i in range(60)) + " " + "x" * 79 + "yyy"
    assert {pair["term"] for pair in personal_data.nearby_words(text, personal_data.entities(text))} == {"x" * 79 + "yyy"}


def test_page_frames_go_and_articles_stay(spark):
    frame = "<nav><a>Home</a></nav><div class='ad'>Buy {0}</div>{1}<footer>&copy; {0}</footer><script>'</p>'</script>"
    plain = "<div>Our site</div><p>Story {0} &amp; more<br>text</p><div>Contact us</div>"
    pages = [(i, f"https://a.example/en/{i}", frame.format(i, f"<article><h1>T</h1><p>Same  text<p><b>{i}</b>x</article>")) for i in range(4)]
    pages += [(i, f"http://b.example/{i}?q=1", plain.format(i)) for i in range(4, 8)] + [(8, None, None), (9, "x", "")]
    got = {r["page_id"]: r["text"] for r in web_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [f"T\nSame text\n{i}x" for i in range(4)]
    assert [got[i] for i in range(4, 8)] == [f"Story {i} & more text" for i in range(4, 8)]
    assert (got[8], got[9]) == ("", "")


STORY = "<article><h1>T</h1><p>One<p>Two</article>"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>x</title><meta charset=utf-8><body>{STORY}",
        f"<title>x</title>{STORY}",
        f"<head><title>x</title>{STORY}",
        f"<div class='has-sidebar'>{STORY}<div class=sidebar>s</div></div>",
        f"<div class='notice'>n{STORY}</div>",
        f"<form action=/><div>menu</div>{STORY}</form>",
        STORY.replace("<article", "<article class='post comments-open'"),
        STORY.replace("<p>One", "<p class=ad>Buy<p>One"),
        STORY.replace("<p>One", "<div><p class=ad>Buy</div>One"),
        STORY.replace("<p>One", "<ul><li class=ad>Buy<ul><li>now</ul><li>One</ul>"),
        STORY.replace("One", "<span class=related>O</span>n<b class=ad>e</b>"),
        f"{STORY}<div id=comments><article>Nice!</article><article class=comment>No</article></div>",
        f"<nav><ul><li>Home<li>News</ul></nav>{STORY}<aside><p>More</aside>",
    ],
)
def test_articles_are_whole_whatever_the_markup(html):
    lines = web_text.text_lines(html)
    assert web_text.Page(1, None, "", "", lines).main_text(None, None) == "T\nOne\nTwo"


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")


def test_languages_of_held_out_documents(spark, corpus, data_dir):
    given = corpus[0].select("doc_id", "lang")
    right = language.document_languages(spark, data_dir).where("held_out").join(given, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_quality_of_held_out_documents(spark, corpus, data_dir):
    scored = quality.document_quality(spark, data_dir).where("held_out").join(corpus[1], "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95


def test_models_handle_odd_texts(spark, documents, no_documents, texts):
    nothing = language.language_model(no_documents.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language.identify_languages(documents, nothing).collect()} == {"und"}
    model = language.language_model(documents.withColumn("lang", F.when(held_out(F.col("doc_id")), None).otherwise("en")))
    got = by_id(language.identify_languages(documents, model))
    assert all((got[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) for i, text in enumerate(texts))
    empty = quality.train_quality(documents, no_documents.select("doc_id", F.lit(1).alias("quality")))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(documents, empty).collect())


def test_empty_tables_and_repeated_rows(spark, documents, no_documents, texts):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    twice = documents.union(documents).union(documents.withColumn("doc_id", F.lit(None).cast("long")))
    operators = [
        lambda d: decontamination.benchmark_overlap(d, items), exact_dedup.exact_duplicates, near_duplicates.near_duplicates, personal_data.personal_data,
        repeated_passages.remove_repeated_passages, tokens.encode_documents, line_templates.drop_recurring_lines,
        lambda d: web_text.extract_text(d, "doc_id", "row", "text"),
    ]
    for operator in operators:
        assert operator(no_documents).count() == 0
        assert operator(twice).count() == 3 * len(texts)
