"""Text operators on small made-up rows, with nulls, empty texts, repeats and clashing columns."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tideline.llm.jobs import document_batches
from tideline.llm.language_id import identify_languages, learn_languages
from tideline.llm.length_buckets import best_boundaries, pack_by_length
from tideline.llm.license_scan import scan_licenses
from tideline.llm.page_text import extract_pages
from tideline.llm.sequence_files import index_sequences, read_sequences, unframe, with_corpus_positions, write_sequences
from tideline.llm.shingle_join import near_duplicates
from tideline.llm.source_mix import mix_sources, taken_texts, word_count
from tideline.llm.token_counts import count_tokens
from tideline.llm.tokenizing import TokenCounter, WordValues, load_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string"
ODD_TEXTS = ["", None, " \n\t", "a", "Ünder the MIT-License, café's 10,5 €!", "x<|endoftext|>y <|ENDOFTEXT|>",
             "a\x1cb \x01 c\x85d e", "ΣΑΣ İstanbul é ́x", "日本語 text 한국어", "word " * 30_000]


def documents(spark, rows):
    return spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_token_counts_and_files_equal_the_library(spark, tokenizer_path, tmp_path):
    docs = documents(spark, [*enumerate(ODD_TEXTS), (None, "no id"), (3, "a")]).withColumn("n_tokens", F.lit("clash"))
    tokenizer = load_tokenizer(tokenizer_path)
    ids_of = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids
    counted = count_tokens(docs, tokenizer_path, limit=5).collect()
    assert len(counted) == 12
    for r in counted:
        n = len(ids_of(r["text"]))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len((r["text"] or "").encode()), n > 5)

    write_sequences(docs, f"{tmp_path}/records", tokenizer_path, end_id=2)
    index = with_corpus_positions(index_sequences(spark, f"{tmp_path}/records", f"{tmp_path}/index"))
    start = 0
    texts = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    for entry, (doc_id, text) in zip(index.orderBy("start").collect(), texts, strict=True):
        ids = np.array([*ids_of(text), 2], "<u4")
        assert (entry["doc_id"], entry["start"], entry["n_tokens"]) == (doc_id, start, len(ids))
        assert entry["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)
    some = read_sequences(index.where("doc_id in (4, 8)")).collect()
    assert {r["doc_id"]: r["ids"] for r in some} == {i: [*ids_of(ODD_TEXTS[i]), 2] for i in (4, 8)}
    data = bytearray(next(p for p in (tmp_path / "records").glob("part-*") if p.stat().st_size).read_bytes())
    data[15] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(unframe(bytes(data)))


def test_license_phrases_and_notices(spark):
    filler = "some words of prose " * 40
    docs = documents(spark, [
        (1, f"{filler} Released under the MIT\nLicense. {filler} CC BY-NC 4.0, cc by nc"), (2, None), (3, ""),
        (4, "the mit license under"), (4, "the mit license under"),
        (5, "Redistribution and use in source and binary forms, with or without changes, are permitted provided "
            "that the following conditions are met:")]).withColumn("score", F.lit("clash"))
    found = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    first = found[1]
    assert (first["n_phrases"], first["first_phrase"], first["last_phrase"]) == (3, 161, 330)
    assert (first["phrase_labels"], first["score"]) == ("cc-by-nc,mit", 1.0)
    assert (found[2]["n_words"], found[2]["labels"], found[2]["score"], found[2]["first_phrase"]) == (0, "", 0.0, None)
    assert found[4]["labels"] == "" and found[5]["labels"] == "bsd" and found[5]["phrase_labels"] == ""
    assert scan_licenses(docs).count() == 6 and scan_licenses(docs.limit(0)).count() == 0


def brute_force_groups(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choices(words, k=draw.choice([3, 6, 40, 120])) for _ in range(12)]
    passage = draw.choices(words, k=30)
    texts = []
    for text in base:
        for _ in range(12):
            copy = list(text)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy[:draw.choice([len(copy), len(copy) * 4 // 5])]
                                  + passage * draw.randrange(2)))
    texts += ["", None, " ", "One two", "one TWO", texts[0], texts[0], "é" * 5000]
    rows = list(enumerate(texts, start=10)) + [(10, texts[0])]
    found = near_duplicates(documents(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_force_groups(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(3)
    rows = [(i, "word " * draw.randrange(60), None, draw.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    docs = documents(spark, [*rows, (None, "x y"), (5, None, None, "b")]).withColumn("taken", F.lit("clash"))
    mixed = mix_sources(docs)
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("size")).collect()
    for s in sources:
        assert abs(s["taken"] - s["target"]) <= 32 and s["taken"] <= 2 * s["size"]
    assert sum(s["target"] for s in sources) == pytest.approx(1.5 * sum(s["size"] for s in sources))
    assert mixed.where("taken > 2 * size").count() == 0
    rows_of = lambda df: sorted(map(str, df.select("doc_id", "source", "size", "taken").collect()))
    assert rows_of(mixed) == rows_of(mix_sources(docs.repartition(7)))
    assert taken_texts(mixed).agg(F.sum(word_count(F.col("text")))).first()[0] == sum(s["taken"] for s in sources)
    assert mix_sources(docs.limit(0)).count() == 0


def test_bucket_boundaries_are_optimal(spark):
    counts = {1: 5, 2: 1, 5: 7, 6: 2, 9: 4, 14: 1}
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= k) - k) for k, n in counts.items())
    best = min(padding((*c, 14)) for c in itertools.combinations(list(counts)[:-1], 2))
    assert padding(best_boundaries(counts, 3)) == best
    docs = documents(spark, [*((i, "w " * (i % 37)) for i in range(300)), (7, None), (8, "w " * 95)])
    packed = pack_by_length(docs, sequence_length=40, buckets=4, budget=200)
    rows = packed.where("length > 0").toPandas()
    assert rows.length.sum() == docs.agg(F.sum(word_count(F.col("text")))).first()[0]
    assert (rows.length <= rows.padded_length).all()
    sizes = rows.groupby(["padded_length", "batch"]).slot.agg(["count", "max", "nunique"]).reset_index()
    assert (sizes.padded_length * sizes["count"] <= 200).all() and (sizes["count"] == sizes["nunique"]).all()
    assert (sizes["count"] == sizes["max"] + 1).all()
    assert packed.where("length = 0 and batch is null").count() == 10
    assert pack_by_length(docs.limit(0)).count() == 0


def test_batches_hold_their_budget_in_tokens(spark, tokenizer_path, tmp_path):
    docs = documents(spark, [*enumerate(ODD_TEXTS), (20, "incomprehensibilities " * 2000)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = load_tokenizer(tokenizer_path)
    counts = {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert counts[20] > 2048
    for packed in (document_batches(spark, str(tmp_path)), corpus_pipeline.packed(spark, docs, str(tmp_path))):
        rows = packed.toPandas()
        assert rows.groupby("doc_id").length.sum().to_dict() == counts
        assert rows.length.max() <= 2048
        assert (rows.groupby(["padded_length", "batch"]).padded_length.sum() <= 65_536).all()


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    syllables = {"xx": ["ba", "lo", "mi", "ter"], "yy": ["øk", "sja", "vø", "ter"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[k], k=3)) for _ in range(20)), k)
            for i, k in enumerate(["xx", "yy"] * 40)]
    model = learn_languages(documents(spark, rows[:60]))
    docs = documents(spark, [*rows[60:], (100, None), (101, "123 !"), (102, "")]).withColumn("score", F.lit("clash"))
    for r in identify_languages(docs, model).collect():
        assert r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1
    nothing = learn_languages(documents(spark, rows).limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_unlabelled_documents_stay_in_the_corpus(spark):
    docs = documents(spark, [(1, "some words"), (2, None), (3, "12 !"), (4, "日本語"), (None, "no id")])
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, None}


def site_texts(spark, page, count=8):
    """The texts found on a made-up site whose pages are ``page`` of their number and an article of their own."""
    rows = [(i, f"http://c.example/{i}", page(i, f"Story {i} tells of {'its own matter ' * 20}number {i}."))
            for i in range(count)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])], [
        f"Story {i} tells of {'its own matter ' * 20}number {i}." for i in range(count)]


def test_long_notices_of_a_site_are_template(spark):
    notice = "We keep what you tell us for as long as the law asks. " * 6  # made up for the test
    found, stories = site_texts(spark, lambda i, story: f"<body><div><p>{story}</p><p>{notice}</p></div></body>")
    assert found == stories


def test_teasers_beside_the_article_are_told_apart(spark):
    found, stories = site_texts(spark, lambda i, story: (
        f"<body><div><p>{story}</p></div><div><p>Teaser {i * 7} of today.</p></div></body>"))
    assert found == stories


def test_an_extra_element_does_not_hide_the_article(spark):
    extra = lambda i: "<div><p>Only today.</p></div>" if i == 3 else ""
    more = lambda i: f"<div><ul><li><a href='/x{i}'>Other story {i * 3}</a></li></ul></div>"
    found, stories = site_texts(spark, lambda i, story: f"<body>{extra(i)}<div><p>{story}</p></div></body>")
    assert found == [("Only today. " if i == 3 else "") + story for i, story in enumerate(stories)]
    found, stories = site_texts(spark, lambda i, story: f"<main>{extra(i)}<div><p>{story}</p></div>{more(i)}</main>")
    assert all(story in text for text, story in zip(found, stories))


def test_template_decides_inside_marked_articles(spark):
    found, stories = site_texts(spark, lambda i, story: (
        f"<main><h1><a href='/{i}'>Title {i}</a></h1><div><p>{story}</p><p>All our articles end so.</p></div>"
        f"<div><ul><li><a href='/x{i}'>Other story {i * 3}</a></li></ul></div></main>"))
    assert found == [f"Title {i} {story} All our articles end so." for i, story in enumerate(stories)]


def test_pages_without_their_surroundings(spark):
    page = ('<html><head><title>T</title></head><body><div id="top-menu">Menu</div>{0}<script>"</p>"</script>'
            '<div class="comments"><p>Nice!</p></div><aside>More</aside><footer>F')
    marked = page.format("<article><h1>A &amp; B</h1><p>One  <b>t</b>wo<p>three<form>f</form></article>")
    plain = page.format('<div class="text"><p>Some longer prose here.</p><p>And &lt;more&gt;.</p></div>')
    rows = [(1, "http://a.example/1", marked), (2, "http://b.example/1", plain), (3, None, None), (4, "x", ""),
            (5, "http://b.example/2", "<p>cut <")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_pages(pages).collect()}
    assert found[1] == ("A & B One two three", 19)
    assert found[2] == ("Some longer prose here. And <more>.", 35)
    assert found[3] == found[4] == ("", 0) and found[5][0].startswith("cut")
    assert extract_pages(pages.limit(0)).count() == 0


def test_word_values_are_made_once():
    made = []
    values = WordValues({"known": 1}, lambda word: made.append(word) or len(word))
    assert [values[w] for w in ["new", "known", "new"]] == [3, 1, 3] and made == ["new"]


def test_rare_words_are_counted_without_being_kept(tokenizer_path):
    counter, tokenizer = TokenCounter(tokenizer_path, ["the"], most=3, most_parts=2), load_tokenizer(tokenizer_path)
    for text in [*filter(None, ODD_TEXTS), "the Thorwsh, don't café's “quoted” thorwsh&&& 12,5 the"] * 2:
        assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert len(counter.words) == 3 and len(counter.part_counts) == 2
