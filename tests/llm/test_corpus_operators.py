"""Each corpus operator against a brute-force version or a law, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import (
    contamination,
    jaccard_join,
    language_id,
    licenses,
    mixing,
    neighbours,
    page_text,
    repeated_text,
    sharding,
    surrogates,
)

WORDS = [f"w{i}" for i in range(400)]


def _sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = _sentence(1, 120)
# Made-up texts: copies, near copies, short, blank, NULL and periodic ones. The column "row" clashes with names used inside.
TEXTS = [
    BASE, BASE, BASE.upper().replace("W", "w"), BASE.replace(" ", "\n", 3), " ".join(BASE.split()[:-6]), "intro " + BASE, None, "", " \t ",
    "one two", "One  two", "one", _sentence(2, 90), _sentence(2, 90)[:300] + _sentence(3, 40), "ab" * 300, "x" + "ab" * 200, "é" * 200, _sentence(4, 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"r{i}") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, row string")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    sets = [_shingles(t) for t in TEXTS]
    low = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs, "doc_id").collect()}
    assert found == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(empty, "doc_id").count() == 0


def _without_repeats(texts, length=100):
    """Bytes, removed bytes, removed runs and hash of the rest for each text, by a scan of all positions."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = True
            seen.add(data[p : p + length])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected[i] = len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    return expected


def _removed(spark, texts, length=100):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeated_text.remove_repeats(df, "doc_id", length=length).collect()}


def test_repeated_passages_equal_a_scan_of_all_positions(docs, empty):
    expected = _without_repeats(TEXTS)
    rows = repeated_text.remove_repeats(docs, "doc_id").collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == expected
    assert {r["doc_id"]: r["row"] for r in rows} == {i: f"r{i}" for i in expected}
    assert repeated_text.remove_repeats(empty, "doc_id").count() == 0


def test_a_change_within_repeated_lines_stays(spark):
    # Made-up texts of one repeated line each; the second of each pair has a few bytes replaced in its middle.
    texts = []
    for seed in range(12):
        lines = f"{_sentence(seed, 8)}\n" * 30
        texts += [lines, lines[:600] + "#%d#" % seed + lines[600 + len("#%d#" % seed) :]]
    assert _removed(spark, texts) == _without_repeats(texts)


def test_passages_with_a_phrase_twice_near_their_edge(spark):
    # Made-up passages of 110 to 180 bytes in differing surroundings, with one phrase twice.
    texts = []
    for seed in range(150):
        phrase, gap = _sentence(seed, 9)[:24], 5 + seed % 40
        passage = f"{phrase}{_sentence(seed + 500, 20)[:gap]}{phrase}{_sentence(seed + 900, 30)[: 60 + seed % 50]}"
        texts += [f"{_sentence(seed + k, 30)}{passage}{_sentence(seed + k + 1, 30)}" for k in (2000, 4000)]
        texts += [f"{_sentence(seed + 6000, 30)}{phrase}{passage}{_sentence(seed + 7000, 30)}"]
    assert _removed(spark, texts) == _without_repeats(texts)
    assert _removed(spark, texts, 64) == _without_repeats(texts, 64)


def test_a_passage_in_every_document_does_not_meet_under_one_key(spark):
    # Made-up texts that share one passage in differing surroundings.
    texts = [f"{_sentence(i + 10_000, 12)} {BASE[:200]} {_sentence(i + 20_000, 12)}" for i in range(4000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    runs = repeated_text.deal_runs(df, 100, repeated_text.crowded_grams(df, 100))
    assert runs.groupBy("key").count().agg({"count": "max"}).first()[0] < 400
    assert _removed(spark, texts) == _without_repeats(texts)


def test_a_shared_passage_takes_as_many_rows_per_document_in_a_larger_corpus(spark):
    def compared(n):
        # Made-up texts that share one passage in differing surroundings.
        texts = [f"{_sentence(i + 10_000, 12)} {BASE[:200]} {_sentence(i + 20_000, 12)}" for i in range(n)]
        df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
        crowded = repeated_text.crowded_grams(df, 100)
        runs = repeated_text.deal_runs(df, 100, crowded).repartition("key").mapInArrow(repeated_text._meet_runs, "doc long, sure boolean, spans binary")
        unsure = runs.where("not sure").groupBy(F.col("doc").alias("id")).agg(F.collect_list("spans").alias("spans"))
        return repeated_text.deal_strings(df.join(unsure, "id"), 100, crowded).count()

    assert compared(1500) < 12 * compared(150)


def test_shards_are_even_and_slots_gapless(docs, empty):
    rows = sharding.assign_shards(docs.unionByName(docs), "doc_id", 5).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {7, 8}
    assert sharding.assign_shards(empty, "doc_id", 5).count() == 0


def test_few_rows_move_when_a_shard_is_added():
    counts = [3] * 4096
    before, after = (sharding.settle_overflow(counts, sharding.ring_owners(n, 64, 12), n) for n in (10, 11))
    place = lambda runs: {(cell, rank): shard for cell, a, b, shard, _ in runs for rank in range(a, b)}
    old, new = place(before), place(after)
    assert old.keys() == new.keys()
    assert sum(old[k] != new[k] for k in old) < 0.4 * len(old)


def test_language_of_held_out_texts(spark, empty):
    # Two made-up languages that share no words but some letters.
    text = {"aa": lambda i: _sentence(i, 12).replace("w", "tor"), "bb": lambda i: _sentence(i, 12).replace("w", "élu")}
    rows = [(i, text[lang](i), lang) for i in range(60) for lang in text]
    model = language_id.train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = [("Torx torque", "aa"), ("élux", "bb"), ("12 €!", "und"), ("", "und"), (None, "und")]
    found = language_id.identify(spark.createDataFrame(asked, "text string, lang_pred string"), model).collect()
    assert [r["lang_pred"] for r in found] == [lang for _, lang in asked]
    assert all(0 <= r["score"] <= 1 for r in found)
    untrained = language_id.train(empty.withColumnRenamed("row", "lang"))
    assert {r["lang_pred"] for r in language_id.identify(spark.createDataFrame(asked, "text string, x string"), untrained).collect()} == {"und"}


def test_unseen_words_stay_unseen_after_a_million_words(spark):
    # Made-up words: a third of a million per text, each in two texts, so that over a million different ones are learned.
    def text(i, lang):
        return F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(350_000)), lambda x: F.translate((x * 4 + i).cast("string"), "0123456789", lang)))

    rows = spark.range(8).select("id", F.when(F.col("id") % 2 == 0, "aa").otherwise("bb").alias("lang"), (F.floor(F.col("id") / 2) % 2).alias("i")).repartition(4)
    model = language_id.train(rows.select("id", "lang", F.when(F.col("lang") == "aa", text(F.col("i"), "abcdefghij")).otherwise(text(F.col("i"), "klmnopqrst")).alias("text")))
    assert len(model.keys[0]) > 1_400_000
    new = "zzzz zzyz " + " ".join("ab" * k for k in range(8, 40))
    hashes = np.unique(language_id._word_pieces([new])[3])
    assert len(hashes) == 34 and not model.find(0, hashes)[1].any()


def test_neighbours_reach_high_recall_and_break_ties(spark):
    data = np.random.default_rng(5).standard_normal((600, 16))
    data[300:340] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    assert vectors.count() == 600
    found = neighbours.search(vectors, vectors.where("id % 50 = 0"), 10, block_rows=200).toPandas()
    hits = 0
    for i in range(0, 600, 50):
        far = np.sqrt(((data - data[i]) ** 2).sum(1))
        far[i] = np.inf
        hits += len(set(np.lexsort((np.arange(600), far))[:10]) & set(found[found.query_id == i].vec_id))
    assert hits >= 0.9 * 120
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(300, 310))


def test_neighbour_search_ends_alike_wherever_it_begins(monkeypatch):
    rng = np.random.default_rng(7)
    data = rng.standard_normal((400, 16))
    data[50:90] = data[0]  # repeated vectors
    queries = [*data[:60], *rng.standard_normal((40, 16)), data[3] * 100, data[0] + 0.001]
    index, counted = neighbours.LineIndex(data, 64), []
    one_by_one = [neighbours.LineIndex(data, 64).nearest(q, 10, 45, i if i < 60 else -1) for i, q in enumerate(queries)]
    count = neighbours.LineIndex._collisions
    monkeypatch.setattr(neighbours.LineIndex, "_collisions", lambda *a: counted.append(1) or count(*a))
    for i, (q, (rows, distance)) in enumerate(zip(queries, one_by_one, strict=True)):
        found = index.nearest(q, 10, 45, i if i < 60 else -1)
        assert found[0].tolist() == rows.tolist() and found[1].tolist() == distance.tolist()
        assert i not in rows or i >= 60
        assert distance.tolist() == np.sqrt(((data[rows] - q) ** 2).sum(1)).tolist()
    assert len(counted) < 5 * len(queries)
    assert [len(x) for x in neighbours.LineIndex(data[:1], 64).nearest(data[0], 10, 45, 0)] == [0, 0]


def test_license_names_and_notices(spark, empty):
    texts = ["Licensed under CC BY-NC 4.0.", "the mit   License; MIT-license", "cc. apache", None, "", "x " * 50 + licenses.NOTICES[1][1].replace("free of", "totally free of")]
    rows = {r["id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id").collect()}
    assert [rows[i]["base_labels"] for i in range(6)] == ["cc-by", "mit", "", "", "", ""]
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (5, 2, 1, 3)
    assert rows[0]["labels"] == "cc-by,cc-by-nc-4.0" and rows[5]["labels"] == "mit" and rows[2]["first_word"] is None
    assert licenses.scan_licenses(empty, "doc_id").count() == 0


def test_page_text(spark):
    notice = "Please sign up to our weekly letter and never miss a story again"
    # Made-up pages: one with an article, three without, which share a notice.
    pages = [
        (0, "http://a.org/1", "<nav>Home</nav><article><h1>T &amp; t</h1><p>one<br>two <b>bold</b></p><div class='ad'>buy</div><script>'</p>'</script></article><footer>f</footer>"),
        *[(i, "http://b.org/%d" % i, f"<div>{notice}</div><div>{_sentence(i, 20)}</div>") for i in (1, 2, 3)],
        (4, None, None),
        (5, "", ""),
    ]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "T & t\none two bold", 1: _sentence(1, 20), 2: _sentence(2, 20), 3: _sentence(3, 20), 4: "", 5: ""}


def test_notices_inside_articles_are_found_by_host(spark):
    # Made-up pages. On one host all articles hold a notice, and each links to the first one's title; one paragraph is quoted once.
    notice, title, quoted = "Please sign up to our weekly letter and never miss a story again", _sentence(50, 10), _sentence(51, 15)
    story = lambda i: f"<p>{_sentence(i, 20)}</p>"
    extra = {1: f"<p>{quoted}</p>", 2: f"<p>{quoted}</p>"}
    letters = [f"<article><h1>{title if i == 0 else f'Story {i}'}</h1>{story(i)}<p>{notice}</p>{extra.get(i, '')}</article><aside>{title}</aside>" for i in range(6)]
    # Another host prints one article four times, with other adverts and one more line each.
    reprints = [f"<div class='ad'>{i}</div><article><h1>Again</h1>{story(20)}{story(21)}<p>Print {i}</p></article>" for i in range(4)]
    pages = [(i, "http://%s.org/%d" % ("a" if i < 6 else "b", i), html) for i, html in enumerate(letters + reprints)]
    found = {r["page_id"]: r["text"].split("\n") for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert found[i] == [title if i == 0 else f"Story {i}", _sentence(i, 20), *([quoted] if i in extra else [])]
    for i in range(4):
        assert found[6 + i] == ["Again", _sentence(20, 20), _sentence(21, 20), f"Print {i}"]


def test_sections_named_like_noise_stay_in_an_article():
    # A made-up page.
    page = (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By someone</p></header><header>Print this</header>"
        "<h2 id='related-work'>Related work</h2><section id='search-methods' class='search-methods'><p>We searched.</p></section>"
        "<h3><span id='Social_history'>Social history</span></h3><div class='box share'>Share this</div></article>"
    )
    text = [text for kind, text in page_text.page_blocks(page) if kind == page_text.CONTENT]
    assert text == ["Title", "By someone", "Related work", "We searched.", "Social history"]


def test_noise_inside_an_article():
    # A made-up page with nested and badly nested tags.
    page = (
        "<main><p>One <b>bold <i>and</b> more</i> text</p><p>two <span class='share'><span>icon</span> Share this</span> three</p>"
        "<ul class='comment-list'><li>First!</li></ul><div class='ad-slot'>Buy</div><div class='box cookie-notice'>We use cookies</div>"
        "<section id='comments'><p>Nice</p></section><div class='search-methods'>We searched</div><h2 id='comments'>Comments on method</h2></main>"
    )
    text = [text for kind, text in page_text.page_blocks(page) if kind == page_text.CONTENT]
    assert text == ["One bold and more text", "two", "three", "We searched", "Comments on method"]


def test_contained_items_equal_exact_containment(spark, docs):
    items = [(0, " ".join(BASE.split()[20:50]).upper()), (1, _sentence(77, 30)), (2, None), (3, ""), (4, "One, two!"), (5, _sentence(4, 3000)[900:1100])]
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    grams = lambda text: {tuple(split(text)[i : i + 5]) for i in range(max(1, len(split(text)) - 4))} if split(text) else set()
    expected = {(d, i) for d, t in enumerate(TEXTS) for i, item in items if grams(item) and len(grams(item) & grams(t)) >= 0.8 * len(grams(item))}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contained_items(docs, "doc_id", "text", table, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(expected) > 6
    clean = contamination.decontaminate(docs, "doc_id", "text", table, "item_id", "text")
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(TEXTS))) - {d for d, _ in expected}


def test_surrogates_keep_type_layout_and_identity(spark):
    # Made-up people and numbers.
    texts = ["Write to jo@mail.org or JO@MAIL.ORG, call +1 (212) 555-0101.", "Mrs Jane Roe met Mr Roe at 10.1.2.3", "Г-жа Петрова", "no data 12", None, "Call +1 (212) 555-0102"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(df, "k").collect()}
    assert [out[i]["n_replaced"] for i in range(6)] == [3, 3, 1, 0, 0, 1]
    assert all(out[i]["text"] == out[i + 6]["text"] for i in range(6)) and out[3]["text"] == texts[3] and out[4]["text"] is None
    mail = re.fullmatch(r"Write to (\S+@\S+\.org) or (\S+), call (\+\d \(\d{3}\) \d{3}-\d{4})\.", out[0]["text"])
    assert mail and mail[2] == mail[1].upper() and mail[3] not in texts[0]
    assert mail[3] not in out[5]["text"]
    assert re.fullmatch(r"Mrs \w+ \w+ met Mr \w+ at [\d.]+", out[1]["text"]) and "Roe" not in out[1]["text"]
    assert out[1]["text"].split()[1] in surrogates.FIRST_NAMES["latin", "f"] and re.fullmatch(r"Г-жа [а-яА-Я]+", out[2]["text"], re.I)


def test_a_person_keeps_one_surrogate_within_a_text(spark):
    # Made-up people; "Smithson" and the mayor are not the person introduced.
    text = "Mr John Smith came. John Smith sat, Mr. Smith and Mr Smith spoke; Smith left. Mrs Smith and Smithson stayed."
    rows = surrogates.replace_personal_data(spark.createDataFrame([(1, text), (2, "John Smith wrote.")], "doc_id long, text string"), "k").collect()
    out = {r["doc_id"]: r for r in rows}
    found = re.fullmatch(r"Mr (\w+) (\w+) came. (\w+ \w+) sat, Mr. (\w+) and Mr (\w+) spoke; (\w+) left. Mrs (\w+) and Smithson stayed.", out[1]["text"])
    first, last, full, *short, wife = found.groups()
    assert full == f"{first} {last}" and set(short) == {last} and wife not in (last, "Smith") and "Smith" not in (first, last)
    assert out[1]["n_replaced"] == 6 and out[2]["text"] == "John Smith wrote."


def test_surrogates_of_odd_mentions(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "ATTEMPTS", 2)
    # Made-up texts: endless dotted text after an @, a very long secret, and a kind with hardly any free surrogate.
    secret = "0123456789abcdef" * 750
    numbers = [f"+1 {a:02} {b:02}" for a in range(100) for b in range(100)]
    df = spark.createDataFrame([(0, "x@" + "a." * 20_000), (1, f"key {secret} end"), (2, ", ".join(numbers))], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(df, "k").collect()}
    assert out[0] == "x@" + "a." * 20_000
    assert len(out[1]) == len(secret) + 8 and secret[:64] not in out[1]
    new = out[2].split(", ")
    assert len(set(new)) == len(numbers) and not any(a == b for a, b in zip(numbers, new, strict=True))


def test_mixing_meets_its_targets(spark):
    kinds = {"clean": "calm", "junk": "###", "toxic": "grr"}
    rows = [(i, f"{_sentence(i, 15)} {kinds[k]}", k) for i, k in enumerate(["clean"] * 120 + ["junk"] * 60 + ["toxic"] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix_to_targets(df, "doc_id", "text", df.select("doc_id", "domain"), {"clean": 0.8, "junk": 0.2, "toxic": 0.0}, "clean").collect()
    rates = {k: np.mean([r["rate"] for r in mixed if r["domain"] == k]) for k in kinds}
    assert rates["clean"] == pytest.approx(1, abs=0.1) and rates["junk"] == pytest.approx(0.5, abs=0.1) and rates["toxic"] < 0.1
    assert Counter(r["copies"] for r in mixed if r["domain"] == "clean") == {1: 120}
    # A small shift reaches the copies as well: 60 junk documents to 48.
    slight = mixing.mix_to_targets(df, "doc_id", "text", df.select("doc_id", "domain"), {"clean": 120.0, "junk": 48.0, "toxic": 40.0}, "clean").collect()
    copies = Counter()
    for row in slight:
        copies[row["domain"]] += row["copies"]
    assert copies["clean"] == 120 and 40 <= copies["junk"] <= 55
    alone = mixing.mix_to_targets(df, "doc_id", "text", df.select("doc_id", "domain").limit(0), {"clean": 1.0, "junk": 1.0}, "clean")
    assert {r["rate"] for r in alone.collect()} == {1.0}
