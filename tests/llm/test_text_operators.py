"""Languages, lines, benchmark passages, pages, personal data, packing and token files."""

import base64
import random
import re
from array import array
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm import tokens
from cartlake.llm.decontamination import benchmark_leaks
from cartlake.llm.language import identify_languages, train_languages
from cartlake.llm.line_templates import drop_recurring_lines
from cartlake.llm.packing import pack, pack_documents
from cartlake.llm.page_text import block_features, extract_pages, is_main, text_blocks, train_tree
from cartlake.llm.personal_data import find_personal_data, regular_spans
from cartlake.llm.queries import document_languages
from cartlake.llm.token_files import decode_levels, encode_levels, read_shards, add_starts, read_tokens, token_at, write_token_files
from tests.llm.conftest import prose


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right, n = found.where("held_out").agg(F.count_if(F.expr("lang_pred = lang")), F.count("*")).first()
    assert right >= 0.98 * n > 0


def test_languages_of_odd_texts(spark, odd_docs, no_docs):
    model = train_languages(odd_docs)
    got = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 3, 4}
    assert all(r.rejected and r.score == 0 for r in got.values() if r.lang_pred == "und")
    assert identify_languages(no_docs, train_languages(no_docs)).count() == 0


def test_other_languages_and_junk_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_languages(docs.where("doc_id % 3 <> 1"))
    held_out = identify_languages(docs.where("doc_id % 3 = 1"), model)
    rejected, n = held_out.agg(F.count_if("rejected"), F.count("*")).first()
    assert rejected <= 0.005 * n
    others = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
              "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
              base64.b64encode(random.Random(1).randbytes(3000)).decode()]  # junk made up for the test
    assert all(model.predict(text)[2] for text in others)


def test_recurring_templates_are_dropped(spark, odd_docs, no_docs):
    # made-up notices that differ in a number and a name
    rows = [(1000 + i, f"{prose(i, 12, 4000)}x{i}\nPrinted on page {i} for our reader {chr(97 + i) * 4} today\n\nThe end") for i in range(12)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = drop_recurring_lines(docs, min_docs=10).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in got}
    for doc_id, text in rows:
        kept = text.split("\n")
        assert texts[doc_id] == "\n".join(kept[:-3] + [""])
    assert texts[12] == prose(3, 5) and texts[0] == ""
    assert drop_recurring_lines(no_docs).count() == 0


@pytest.mark.parametrize("size", [40, 400, 3000])
def test_notices_with_two_fields_go_at_every_corpus_size(spark, size):
    # a made-up notice with 100 names and 50 sections
    names, sections = (prose(seed, 900, 4000).replace(",", "").replace(".", "").split() for seed in (1, 2))
    names, sections = sorted(set(names))[:100], sorted(set(sections))[:50]
    rows = [(i, f"this story was written by {names[i % 100]} for the {sections[i // 7 % 50]} pages of our paper") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_recurring_lines(docs).where("n_dropped = 1").count() == size


@pytest.mark.parametrize("size", [300, 2000, 60_000])
def test_notices_of_one_leaf_go_and_sentences_that_begin_alike_stay(spark, size):
    # made-up notices: ten with the same leading words and length, each with two fields
    words = sorted(set(prose(5, 4000, 4000).replace(",", "").replace(".", "").split()))
    own = [words[i * 5:i * 5 + 5] for i in range(10)]
    notices = [f"please note that {a} {words[100 + i % 97]} {b} {c} {words[200 + i // 10 % 89]} {d} {e}"
               for i in range(size) for a, b, c, d, e in [own[i % 10]]]
    alike = [f"I went to the {word}" for word in words[300:312]]
    # every place has its common words, which meet by chance
    rng = random.Random(1)
    chance = [" ".join(["then he said", *(rng.choice(words[:8]) if rng.random() < 0.4 else rng.choice(words) for _ in range(9))])
              for _ in range(min(size, 2000))]
    lines = notices + alike + chance
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    dropped = {r[0] for r in drop_recurring_lines(docs).where("n_dropped = 1").select("doc_id").collect()}
    assert dropped == set(range(size))


def test_lines_of_one_document_are_no_template(spark):
    # made-up price lists: one document with many alike lines, then ten documents with one or two
    fruit = ["apples", "pears", "plums", "figs", "limes", "dates", "grapes", "melons", "cherries", "lemons", "kiwis", "quinces"]
    alone = [(1, "\n".join(f"The price of {x} is low" for x in fruit)), (1, "other words")]
    shared = [(10 + i, f"The cost of {x} is high\nThe cost of {x}s is high") for i, x in enumerate(fruit[:10])]
    got = drop_recurring_lines(spark.createDataFrame(alone + shared, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in got} == {1: 0} | {doc_id: 2 for doc_id, _ in shared}


def test_passages_with_replaced_words_are_found(spark, odd_docs, no_docs):
    item = [f"word{i}" for i in range(20)]
    changed = [w if i not in (4, 11) else "other" for i, w in enumerate(item)]
    broken = [w if i % 4 else "other" for i, w in enumerate(item)]
    texts = {1000: item, 1001: changed, 1002: broken, 1003: item[:10], 1004: [w.upper() + "," for w in item[3:17]]}
    rows = [(i, f"{prose(i, 50)} {' '.join(words)} {prose(i + 50, 50)}") for i, words in texts.items()]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()} == {(1000, 1), (1001, 1), (1004, 1)}
    assert benchmark_leaks(no_docs, bench).count() == benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = {1: "Which of these rivers is the longest one?", 2: "True or false?", 3: "one two three four five six seven eight nine ten eleven twelve"}
    texts = {10: "Quiz. Which of these rivers is the longest one? Nobody knew.", 11: "which of these rivers is the widest one",
             12: "true, or false", 13: "Is it true or false? I wonder.", 14: f"say {items[3]} and stop", 15: "rivers is the longest one", 16: None}
    docs, bench = (spark.createDataFrame(list(x.items()), f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()} == {(10, 1), (12, 2), (14, 3)}


def test_article_text_of_pages(spark):
    html = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home page</a></nav>"
            "<article><h1>Caf&eacute;  news</h1><p><b>First\n line<br>goes &lt;on&gt;<p>Second.</article><div class=ad>Buy!</div>"
            "<div id='comments'><p>I liked reading this very much indeed.</p></div><footer>&copy; us</body>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p"), (1, "u", html)],
                                  "page_id long, url string, html string").withColumn("text", F.lit("extra"))
    got = Counter((r.page_id, r.text) for r in extract_pages(pages).collect())
    assert got[1, "Café news\nFirst line goes <on>\nSecond."] == 2
    assert got[2, ""] == got[3, ""] == 1 and sum(got.values()) == 5


@pytest.mark.parametrize("wrapper", ["<form id=page>", "<div class='content has-sidebar'>", "<main><div class='with-sidebar'>", "<form><div class=widget>"])
def test_articles_in_page_wide_containers(spark, wrapper):
    html = (f"<body>{wrapper}<article><h1>Old bridge</h1><p>The bridge is closed.<div class=promo>Buy!</div></article>"
            "<div class='comments'><article><p>I liked reading this very much indeed.</article></div>"
            "<aside><article><p>Another story that you may like to read.</article></aside></body>")
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_pages(pages).first().text == "Old bridge\nThe bridge is closed."


def _split_features(tree):
    return set() if isinstance(tree, bool) else {tree[0]} | _split_features(tree[2]) | _split_features(tree[3])


def test_pages_without_telling_names_are_judged_by_their_neighbours(spark):
    # made-up pages, none of them in the training table; True marks the article
    snow = ("Snow fell on the pass during the night and the road crews were out before dawn to clear it. "
            "By noon the first lorries could go up again.")
    tea = "Drivers who had slept in their cabs were given tea and bread by the people of the village, as they are every winter."
    link = "<div><a href='/{0}'>{0}</a></div>".format
    pages = [
        [(False, f"<div class='masthead'>{link('Start')}{link('News')}{link('Video and pictures')}</div>"),
         (True, f"<div><h1>Snow closes the pass</h1><p>{snow}</p><p>{tea}</p><p>It will be better soon.</p><p>{snow}</p></div>"),
         (False, f"<div class='colophon'><p>© 2024 Mountain News. No part may be copied.</p>{link('Imprint')}</div>")],
        [(False, "<table><tr><td><a href='/1'>Shop</a></td><td><a href='/2'>My basket</a></td></tr></table>"),
         (True, f"<div><h2>Winter on the road</h2><p>{tea}</p><p>Drive safely.</p><p>{snow}</p><p>{tea}</p></div>"),
         (False, f"<div>Get our letter every week</div>{link('Terms')}{link('Privacy')}<div>© Mountain News</div>")],
        [(False, link("Start") + link("All news")),
         (True, f"<div><p>{snow}</p><p>{tea}</p><h3>What next?</h3><p>{snow}</p></div>"),
         (False, f"{link('Older story')}{link('Newer story')}<div>Printed on recycled paper.</div>")]]
    tree = train_tree(spark)
    assert _split_features(tree) & {0, 1, 2, 3, 6, 7, 8, 9}
    for page in pages:
        labels = [label for label, html in page for _ in text_blocks(html)]
        blocks = text_blocks("".join(html for _, html in page))
        assert [is_main(tree, features) for features in block_features(blocks)] == labels


def test_short_and_linked_blocks_of_an_article_stay(spark):
    html = ("<body><nav><a href='/'>Home</a></nav><article><h1>Links</h1><ul><li><a href='/a'>Map</a><li><a href='/b'>Road office</a></ul>"
            "<p>So.<p><a href='/c'>Buses</a><p>Drive safely.</article><footer>us</footer>")
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_pages(pages).first().text == "Links\nMap\nRoad office\nSo.\nBuses\nDrive safely."
    assert extract_pages(pages.limit(0)).count() == 0


def test_regular_forms_equal_plain_patterns():
    # made-up identifiers in awkward places
    text = ("a@b.co_x@y.zz @@ q@q a.b+c@d-e.f.g. 1.2.3.4.5.6.7.8 300.1.1.1 1.2.3; 4111 1111-1111 1111; 4111111111111112; "
            "+1 (555) 010-0199) +12 +1234567890123456 " + "x" * 50_000)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    got = regular_spans(text)
    short = text[:-49_000]
    for kind, pattern in plain.items():
        expected = [m.span() for m in re.finditer(pattern, short)
                    if kind != "ip" or all(int(x) <= 255 for x in m.group().split("."))]
        assert [(a, b) for k, a, b in got if k == kind] == expected
    assert [text[a:b] for k, a, b in got if k == "card"] == ["4111 1111-1111 1111"]
    assert [text[a:b] for k, a, b in got if k == "phone"] == ["+1 (555) 010-0199"]


def test_context_discovers_identifiers(spark, odd_docs, no_docs):
    # made-up phone numbers; the last two have no country code
    rows = [(1000 + i, f"{prose(i, 9)} please call +1 (555) 010-{i:04} soon") for i in range(8)]
    rows += [(1100, "please call 555-0142 soon"), (1101, "order number 555-0142 shipped")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[1100].discovered] == [("phone", 12, 20)]
    assert not got[1101].discovered and not got[0].regular
    assert find_personal_data(no_docs).count() == 0


def test_one_word_labels_discover_identifiers(spark):
    # made-up contact blocks, each under another name
    rows = [(i, f"{prose(i, 1, 4000)}x{i}\nPhone: +1 (555) 010-{i:04}\nsome street") for i in range(8)]
    rows += [(100, "Jane Doe\nPhone: 555-0142"), (101, "Phone: 555-0143"), (102, "by phone\nItem 555-0144")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[100].discovered] == [("phone", 16, 24)]
    assert [tuple(s) for s in got[101].discovered] == [("phone", 7, 15)]
    assert not got[102].discovered


def test_secrets_behind_telling_words_lead_to_others(spark):
    # made-up secrets; the word "credential" is learned from values that also stand behind "token"
    keys = [random.Random(i).randbytes(20).hex() for i in range(12)]
    rows = [(i, f'set token = "{key}" now') for i, key in enumerate(keys[:6])]
    rows += [(20 + i, f"the credential {key.upper()}.") for i, key in enumerate(keys[:8])]
    rows += [(40, f"see commit {keys[8]}"), (41, f"open https://example.com/token/{keys[9]}"), (42, "the key 2024-results"),
             (43, "token abcdefghijklmnopqrst"), (44, f"API_KEY={keys[10]}=="), (45, f"token {keys[11]}@example.com")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    got = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.discovered] for i, r in found.items()}
    assert all(got[i] == [("secret", keys[i])] for i in range(6))
    assert all(got[20 + i] == [("secret", keys[i].upper())] for i in range(8))
    assert got[44] == [("secret", keys[10] + "==")]
    assert not any(got[i] for i in (40, 41, 42, 43, 45))


def _ids(text, end):
    encoder = tokens.encoder(tokens.vocabulary_json())
    return array("I", [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, end])


@pytest.mark.parametrize("text", ["a  b", "a   b", " a", "a ", "a \n b", "x\ny z", "don't stop.", "\xa0 a b", "é, ü. ...", "   ",
                                  "<|endoftext|> a<|endoftext|>"])
def test_encoder_equals_the_tokenizer(text):
    vocabulary = tokens.vocabulary_json()
    plain = Tokenizer.from_str(vocabulary)
    assert tokens.encoder(vocabulary).encode(text) == array("I", plain.encode(text, add_special_tokens=False).ids).tobytes()


def test_packing_keeps_every_id(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, length=64, group_chars=100_000).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for row in docs.collect():
        own = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == _ids(row.text, 0).tobytes()
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own).bit_count() == 1
    assert pack_documents(no_docs).count() == 0


def test_pack_uses_first_fit_decreasing():
    assert sorted(sorted(x[0] for x in s) for s in pack([5, 3, 8, 2, 6], 8)) == [[0, 1], [2], [3, 4]]


def test_codes_round_trip_and_give_single_ids():
    import numpy as np
    ids = np.random.default_rng(1).choice([3, 255, 256, 50_000, 70_000, 2**31], 5000).astype("<u4")
    levels = encode_levels(ids)
    assert (decode_levels(levels) == ids).all()
    assert [token_at(levels, i) for i in range(0, 5000, 7)] == ids[::7].tolist()


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, tmp_path):
    docs, path = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), str(tmp_path / "files")
    write_token_files(docs, path)
    got = {r.doc_id: r for r in add_starts(spark, path, read_shards(spark, path)).collect()}
    every = array("I")
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = _ids(row.text, 2)
        assert (got[row.doc_id].start, bytes(got[row.doc_id].ids)) == (len(every), ids.tobytes())
        every.extend(ids)
    wanted = [0, 1, 777, len(every) - 1]
    places = spark.createDataFrame([(x,) for x in [*wanted, len(every)]], "place long")
    assert {r.place: r.token for r in read_tokens(spark, path, places).collect()} == {x: every[x] for x in wanted}
