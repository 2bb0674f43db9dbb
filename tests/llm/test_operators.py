"""Corpus operators on small texts, against direct computations.  All texts and personal data are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest

from playlake.llm import archives, components, distribution, languages, leaks, main_text, mixing, personal_data, repeats, similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n long"


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or {}).get(i, "aa"), "s", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def words(rng, count, letters="abcdefgh"):
    return [("".join(rng.choices(letters, k=rng.randint(2, 7)))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [" ".join(words(rng, 120)) for _ in range(12)]
    near = base[0].split()
    near[60] = "changed"
    long = " ".join(words(rng, 20000))
    return [*base, base[0], " ".join(near), None, "", " \n\t", "one", "one", long, base[1] + " " + base[2]]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41), (41, 40)], "a long, b long")
    assert {r.node: r.component for r in components.components(links).collect()} == {**{i: 0 for i in range(21)}, 40: 40, 41: 40}


def test_repeated_passages_are_found_to_the_word(spark):
    rng = random.Random(5)
    passage = words(rng, 60)
    rows = [" ".join(words(rng, 70, "mnop") + passage + words(rng, 30, "qrst")), " ".join(words(rng, 5, "uvwx") + passage), " ".join(words(rng, 200, "ijkl")), None, ""]
    found = {r.doc_id: [(p.first_word, p.end_word) for p in r.passages] for r in repeats.repeated_passages(table(spark, rows)).collect()}
    assert found == {0: [(70, 130)], 1: [(5, 65)]}


def test_leaks_also_paraphrased(spark):
    rng = random.Random(7)
    items = [words(rng, 30) for _ in range(5)]
    changed = [w if k % 6 else "other" for k, w in enumerate(items[3])]
    rows = [" ".join(words(rng, 50, "mnop") + items[1] + words(rng, 50, "mnop")), " ".join(words(rng, 45, "mnop") + changed), " ".join(words(rng, 300, "mnop")), None, ""]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, rows), bench).collect()} == {(0, 1), (1, 3)}
    assert leaks.find_leaks(table(spark, rows), bench.where("item_id > 8")).count() == 0


def test_leaks_of_an_item_in_a_third_of_the_texts(spark):
    rng = random.Random(13)
    items = [words(rng, 30) for _ in range(5)]
    rows = [" ".join(words(rng, rng.randint(20, 60), "mnop") + (items[2] if i % 3 == 0 else []) + words(rng, 40, "mnop")) for i in range(600)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, rows), bench).collect()} == {(i, 2) for i in range(0, 600, 3)}


def test_leaks_of_long_items(spark):
    rng = random.Random(17)
    items = [words(rng, n) for n in (600, 400, 61, 30)]
    rows = [" ".join(words(rng, 35 * i, "mnop") + item + words(rng, 90, "mnop")) for i, item in enumerate(items)] + [" ".join(items[0][:200])]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = leaks.find_leaks(table(spark, rows), bench).collect()
    assert {(r.doc_id, r.item_id, r.common_share) for r in found} == {(i, i, 1.0) for i in range(4)}


def test_languages_of_mixed_and_odd_texts(spark):
    rng = random.Random(11)
    a, b = (lambda n: " ".join(words(rng, n, "abcde"))), (lambda n: " ".join(words(rng, n, "vwxyz")))
    train = table(spark, [a(200), b(200), None, a(50)], {1: "bb", 3: None})
    model = languages.train_languages(train)
    found = {r.doc_id: r for r in languages.label_languages(table(spark, [a(30), b(30), a(40) + " " + b(20), None, "", "12 3!", "жук"]), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", "aa", "und", "und", "und", found[6].lang_pred]
    assert found[6].lang_pred in ("aa", "bb")
    assert [(s.first_word, s.end_word, s.lang) for s in found[2].spans] == [(0, 40, "aa"), (40, 60, "bb")]
    assert {r.lang_pred for r in languages.label_languages(train, languages.train_languages(train.limit(0))).collect()} == {"und"}


def test_rows_in_known_languages_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "a"), (2, "der Hund und die Katze", "de", "b"), (3, "12 34", "en", "c"), (4, None, None, None), (1, "the cat and the dog", "en", "a")],
                                 "doc_id long, text string, lang string, lang_pred string")
    kept = languages.in_known_language(docs, languages.train_languages(docs))
    assert kept.schema == docs.schema
    assert sorted(r.lang_pred for r in kept.collect()) == ["a", "a", "b"]


def test_quality_counts(spark):
    rows = ["a b c d e x a b c d e\nline one\nline one\n\n", None, "", "é # $ ü"]
    docs = table(spark, rows)
    found = {r.doc_id: r for r in distribution.score_quality(docs, distribution.learn_references(docs)).collect()}
    assert (found[0].n_words, found[0].word_chars, found[0].n_dup_lines, found[0].n_repeat_words, found[0].base_failed) == (15, 25, 1, 10, True)
    assert (found[3].n_words, found[3].word_chars, found[3].n_symbols) == (4, 4, 2)
    assert found[1].n_words == found[2].n_words == 0 and not found[1].kept


def test_personal_data_and_redaction(spark):
    rows = ["É mail a.b@c.example.org or +1 (222) 555-0100, 10.0.0.256 10.0.0.1.", None, "", "card 4111 1111 1111 1111"]
    docs = table(spark, rows)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.sure] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [("email", 7, 24), ("ip", 58, 66), ("phone", 28, 45)], 1: [], 2: [], 3: [("card", 5, 24)]}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean == {0: "É mail [email] or [phone], 10.0.0.256 [ip].", 1: None, 2: "", 3: "card [card]"}


def test_archives_round_trip_and_zip64(spark, scratch):
    long = "<p>é" + "x" * 1500
    pages = spark.createDataFrame([(1, "http://a b", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short")], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/zips")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in archives.read_archives(spark, f"{scratch}/zips").collect()}
    size = len(long.encode())
    assert found == {1: ("revisit", 2, size, None), 2: ("response", None, size, long), 3: ("response", None, 0, ""), 4: ("response", None, 5, "short"), 5: ("response", None, 5, "short")}

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z, z.open("big", "w", force_zip64=True) as member:
        member.write(gzip.compress(b"data"))

    class Memory:
        size = len(out.getvalue())

        def read(self, offset, length):
            return out.getvalue()[offset : offset + length]

    at, length = archives.members(Memory())["big"]
    assert gzip.decompress(out.getvalue()[at : at + length]) == b"data"


def test_damaged_payloads_are_errors():
    # records made up for the test: one is whole, one is cut, one has a wrong letter
    digest = hashlib.sha1(b"short").hexdigest()
    record = lambda payload: gzip.compress(archives.warc_record(1, "u", 5, digest, None, payload, "1970-01-01T00:00:00Z"))
    assert archives.parse_record(record(b"short"))["payload_digest"] == digest
    for payload in (b"shor", b"shirt"):
        with pytest.raises(ValueError, match="damaged record"):
            archives.parse_record(record(payload))


def test_main_text():
    page = '<nav>menu</nav><div class="ad">buy</div><article><h1>A &amp; B</h1><p>one <b>two</b><br>three<div class="comments">no</div></article><footer>f</footer>'
    assert main_text.main_text(page) == "A & B one two three"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x</script>") == ""


def test_main_text_inside_elements_named_like_asides():
    main = main_text.main_text
    long = " ".join(["many words of one long paragraph"] * 10)
    assert main('<div class="layout has-sidebar"><article><p>text</article></div>') == "text"
    assert main('<form class="form"><nav>menu</nav><main><p>text</main></form>') == "text"
    assert main('<div class="sidebar"><article><p>text<div class="comments"><article>no</article></div></article></div>') == "text"
    assert main('<article><div class="entry-header"><h1>title</h1></div><p>one<h2 id="related-work">two</h2><p id="notice">three</article>') == "title one two three"
    assert main(f'<div>x</div><div id="widget"><p>{long}<p>{long}</div>').endswith(f"{long} {long}")
    assert main(f'<article>short</article><div class="comment-list"><article>{long}</article></div>') == "short"


def test_main_text_is_whole():
    main = main_text.main_text
    long = " ".join(["many words of one long paragraph"] * 10)
    assert main(f"<main><h1>title</h1><p>lead<article><p>{long}</article></main>") == f"title lead {long}"
    assert main(f"<article><p>{long}</article><article><p>{long} end</article>") == f"{long} {long} end"
    items = "".join(f"<li>{x}</li>" for x in "abcde")
    assert main(f'<div><p>{long}</p><ul>{items}</ul><p>{long}</p></div><div class="site-footer">no</div>') == f"{long} a b c d e {long}"


def test_main_text_with_end_tags_left_out():
    text = main_text.main_text
    assert text('<article><p class="ad">buy now<p>article text</article>') == "article text"
    assert text('<article><ul><li class="ad">buy<li>one<li>two</ul><table><tr><td class="advert">buy<td>cell<tr><td>more</table></article>') == "one two cell more"
    assert text('<article><p>one<div class="ad"><p>buy</div>two</article>') == "one two"


def test_main_text_without_comments_and_adverts_of_any_name():
    for name in ("user-comments", "reader-comments", "post-comments", "google-ads", "ad-300x250"):
        assert main_text.main_text(f'<article><p>The text.</p><div class="{name}">Something else.</div></article>') == "The text.", name
    assert main_text.main_text('<article class="x"><div class="has-comments"><p>The text.</p></div></article>') == "The text."


def test_main_text_of_deep_pages_takes_little_memory():
    import tracemalloc

    # Made-up pages whose elements are never closed.
    def peak(n: int) -> int:
        tracemalloc.start()
        assert main_text.main_text("<article>" + "<div>word " * n) == " ".join(["word"] * n)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(20_000) < 3 * peak(10_000)


def test_mix_stays_within_budget(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 50 == 0 else "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, block_docs=50).toPandas()
    assert mix.tokens.sum() <= sum(1 + i % 7 for i in range(2000))
    assert not mix.duplicated(["doc_id", "pass"]).any() and mix["pass"].max() <= 4
    assert (mix.source == "small").mean() > 0.15
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_uses_the_budget_of_a_last_pass_beside_long_documents(spark):
    rows = [(i, "w " * (3000 if i % 50 == 0 else 20), "only") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    half = mixing.mix_sources(docs, budget_share=0.5, block_docs=100).toPandas()
    budget = sum(len(t.split()) for _, t, _ in rows) / 2
    assert 0.9 * budget < half.tokens.sum() <= budget and not half.doc_id.duplicated().any()


def test_thousands_of_addresses_in_one_text(spark):
    text = " ".join(f"é{i} a{i}@b.example" for i in range(20_000))
    row = personal_data.find_personal_data(table(spark, [text, "none@"])).where("doc_id = 0").first()
    assert [text[s.start : s.end] for s in row.sure] == [f"a{i}@b.example" for i in range(20_000)]


def test_language_in_a_script_without_a_range(spark):
    docs = table(spark, ["the cat sat on the mat"] * 3 + ["తెలుగు భాష మాట"] * 3 + ["ភាសាខ្មែរ"] * 3, {**dict.fromkeys(range(3), "aa"), **dict.fromkeys(range(3, 6), "te"), **dict.fromkeys(range(6, 9), "km")})
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in languages.label_languages(docs, languages.train_languages(docs)).collect()}
    assert found == {i: (("aa", "te", "km")[i // 3], True) for i in range(9)}


def test_character_classes_follow_unicode():
    text = ["aÉß Я", "漢字、。", "٣4 €😀#", None, ""]
    names = distribution.CLASSES
    counted = distribution.class_counts(distribution.Words.of(pa.array(text)))
    want = [{"lower": 2, "upper": 2, "space": 1}, {"letter without case": 2, "sentence mark": 2}, {"digit": 2, "space": 1, "symbol": 3}, {}, {}]
    assert [{names[k]: int(n) for k, n in enumerate(row) if n} for row in counted] == want


def test_text_far_from_its_language_is_dropped(spark):
    rng = random.Random(5)
    usual = ["the " + " the ".join(words(rng, 100)) for _ in range(40)]
    odd = " ".join("%$" * rng.randint(1, 4) + str(k) for k in range(200))  # passes the base rules
    docs = table(spark, [*usual, odd, "short % text"])
    scored = {r.doc_id: r for r in distribution.score_quality(docs, distribution.learn_references(docs)).collect()}
    assert not scored[40].kept and not scored[40].base_failed and all(scored[i].kept for i in range(40))
    assert scored[41].class_distance is None
