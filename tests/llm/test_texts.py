"""Decontamination, packing, archives, page text and licences on small tables made for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
from tokenizers import Tokenizer

from gaffer.llm import decontamination, html_text, licences, packing, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window=10):
    """Every window of every item tried at every place."""
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        for a in range(len(item) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == item[a : a + size]:
                    hit.update(range(b, b + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_passages_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["the", "Été", "is", "5", "On", "a", "b"]

    def some(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(k, some(rng.randrange(10, 25))) for k in range(12)] + [(90, "Short, item!"), (91, None), (92, "?!")]
    texts = [None, "", "?", "short ITEM", "a short-item again short item"]
    texts += [f"{some(9)}. {items[k][1].upper() if k % 2 else items[k][1]}, {some(20)}" for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {k: plain_hits(t, items) for k, t in enumerate(texts)}
    for size in (decontamination.BLOCK_CHARS, 200):  # in one block, then in several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        rows = decontamination.find_passages(docs, benchmark).collect()
        assert {r.row: (r.n_words, r.n_hit, r["items"]) for r in rows} == want


def test_passages_are_cut_and_other_rows_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    around = " ".join(f"w{k}" for k in range(40))
    rows = [(1, f"É {around}. {passage}! end", 5, "x"), (2, around, 5, None), (3, passage, 5, "y"), (4, None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r.doc_id: r for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert kept.keys() == {1, 2, 4}
    assert kept[1].text == f"É {around}. ! end" and kept[1].n_chars == len(kept[1].text)
    assert (kept[2].text, kept[2].n_chars, kept[4].text, kept[4].spans) == (around, 5, None, "z")
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 4


def test_packed_ids_round_trip(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    long = "Ça va, it's 2024... " * 900
    texts = [None, "", "x", long, "<|endoftext|> A. b", "é İ Σας.", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, TOKENIZER, 64).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert all(p.offset + p.length <= 64 for p in pieces)
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_tokenising_by_words_equals_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = packing.word_ids(open(TOKENIZER, encoding="utf-8").read()).encode
    rng = random.Random(4)
    letters = "aAbé.,  \n\t\x01\x1c\x7f'<|>sStT1́İΣ×ßç€- "
    for _ in range(1500):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 30)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == want, ascii(text)


def test_archives_round_trip(spark, scratch):
    copy = "<p>copy</p>" * 30
    pages = [(1, "http://a/1", copy), (8, "http://a/2\r\nX: y", copy), (3, None, copy), (4, "u", "é\r\n\r\nWARC/1.1"), (5, "v", None), (6, "w", "")]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_archives(table.repartition(2), f"{scratch}/all")
    records = {r.page_id: r for r in warc.read_records(index, f"{scratch}/all").collect()}
    assert len(records) == len(pages) == index.count()
    for page_id, _, html in pages:
        data, record = (html or "").encode(), records[page_id]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (record.payload_bytes, record.payload_digest) == (len(data), digest)
        assert record.payload is None if record.refers_to else bytes(record.payload) == data
    assert {k: r.refers_to for k, r in records.items()} == {1: 8, 3: 8, 8: None, 4: None, 5: 6, 6: None}
    few = warc.read_records(index.where("url = 'u'"), f"{scratch}/all").collect()
    assert [bytes(r.payload).decode() for r in few] == ["é\r\n\r\nWARC/1.1"]
    larger = warc.write_archives(table, f"{scratch}/large", min_revisit_bytes=1)
    assert larger.where("record_type = 'revisit'").count() == 2
    assert warc.write_archives(table.limit(0), f"{scratch}/none").count() == 0


#: A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{x}</style></head><body class="has-sidebar">
<header><a href=/>Home</a> Site name</header><nav><ul><li><a href="/a">A</a><li><a href='/b>'>B</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, as everyone does.</div>
<article><header><h1>Head &amp; line</h1></header><p>First   <b>bold</b>
paragraph &lt;here&gt;.<br>Same block.<p>Ti.<div class="ad">Buy this now, it is very cheap today.</div>
<script>var t = "</p><p>no</p>";</script><p>See <a href="x">this other page</a>.</p><!-- <p>hidden</p> --></article>
<section id="comments"><article><p>A reader wrote this long comment about the article above it.</p></article></section>
<form><label>Name</label> <input name=a></form><aside>More</aside><footer>&copy; us</footer></body>"""


def test_main_text_of_a_page(spark):
    want = "Head & line\nFirst bold paragraph <here>. Same block.\nTi.\nSee this other page."
    assert html_text.main_text(PAGE) == want
    rows = [(1, "u", PAGE, 3), (2, None, None, 4), (3, "v", "", 5), (4, "w", "<nav>x</nav><", 6), (1, "u", PAGE, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(pages).collect())
    assert found[:2] == [(1, want, len(want))] * 2
    assert [(k, n) for k, _, n in found[2:4]] == [(2, 0), (3, 0)]


def test_pages_without_semantic_tags():
    text = "This is a long enough paragraph of running text that no menu or footer would hold, with a few commas."
    menu = "<ul>" + "<li><a href=x>Go</a></li>" * 6 + "</ul>"
    assert html_text.main_text(f"<body>{menu}<p>{text}</p><p>{text}</p>{menu}") == f"{text}\n{text}"


def test_skipped_elements_end_at_their_own_closing_tag():
    text = "This is a long enough paragraph of running text that no menu or footer would hold, with a few commas."
    article = f"<article><p>{text}</p></article>"
    for skipped in (
        "<script>for(i=0;i<n;i++){f(i)}</script>",
        "<SCRIPT>if (a<b) t = '<!--'</Script >",
        "<style>/* <a' */</style>",
        "<title>x <y</title>",
        "<svg><path d='M0'/></svg>",
        "<button>",
    ):
        assert html_text.main_text(f"<body>{skipped}{article}<script>x<y</script></body>") == text, skipped
    assert html_text.main_text(f"<body>{article}<script>var t = '<p>{text}</p>'") == text


def test_articles_inside_marked_sections_and_forms():
    text = "This is a long enough paragraph of running text that no menu or footer would hold, with a few commas."
    article, plain = f"<article><h1>Head</h1><p>{text}</p></article>", f"<h1>Head</h1><p>{text}</p><p>{text}</p>"
    fields = "<label>Name</label><p><input name=a></p><label>Town</label><p><a href=x>Send</a></p>"
    for page in (
        f'<div class="layout has-sidebar">{article}</div>',
        f"<form id=page>{fields}{article}</form>",
        f'<div class="sidebar">{article}</div>',
        f'<div class="menu"><main><h1>Head</h1><p>{text}</p></main></div>',
        f'<div id="comments"><main>{article}</main></div>',
    ):
        assert html_text.main_text(f"<body>{page}</body>") == f"Head\n{text}", page
    for page in (f"<form>{plain}</form>", f'<div class="widget"><div>{plain}</div></div>', f'<div class="no-ads">{plain}</div>'):
        assert html_text.main_text(f"<body>{page}</body>") == f"Head\n{text}\n{text}", page
    for page in (f"<form>{fields}</form>", f'<div class="comments">{article}</div>', f"<aside>{article}</aside>", f"<footer>{plain}</footer>"):
        assert html_text.main_text(f"<body>{page}</body>") == "", page


PROSE = "This is a long enough paragraph of running text that no menu or footer would hold, with a few commas."


def test_furniture_beside_an_article_is_dropped():
    names = "sidebar notice newsletter promo menu subscribe site-header cookie-bar comment-body commentlist ad-slot other"
    for name in names.split():
        for page in (
            f'<article><p>{PROSE}</p></article><div class="{name}"><p>{PROSE}</p></div>',
            f'<div class="{name}"><p>{PROSE}</p></div><main><p>{PROSE}</p></main>',
        ):
            assert html_text.main_text(f"<body>{page}</body>") == PROSE, page
    assert html_text.main_text(f"<article><p>{PROSE}</p></article><form><p>{PROSE}</p></form>") == PROSE
    # Without an article, marked sections give way to plain ones.
    plain = f"<div><p>{PROSE}</p><p>{PROSE}</p></div>"
    assert html_text.main_text(f'{plain}<div class="sidebar"><p>{PROSE}</p></div>') == f"{PROSE}\n{PROSE}"
    # A short teaser does not displace the text of the page.
    teaser = "<article><a href=x>Read on</a></article>"
    assert html_text.main_text(f"{plain}{teaser}").startswith(f"{PROSE}\n{PROSE}")


def test_broken_tags_lose_no_text():
    for page, want in (
        ("<p title=it's>Second</p><p>third isn't</p>", "Second\nthird isn't"),
        ('<p title="a>First</p><p>second</p>', "First\nsecond"),
        ("<p data-class='ad' title='x > y'>First</p><div data-id=ad><p>second</p></div>", "First\nsecond"),
        ("<p>1 < 2 and </3 x>so</p><p>cut <a href='http://x", "1 < 2 and so\ncut"),
        (f"<p>&#{'0' * 6000}65; &#{'9' * 6000};</p>", "A \ufffd"),
        ("<p>x<!--> y</p>", "x y"),
    ):
        assert html_text.main_text(f"<article>{page}") == want, page[:80]


def test_time_grows_with_the_length_of_a_broken_page():
    parts = ("<a ", "<a b='", '<a b=">" ', "<!x ", "</script ", "<script></script ", "<div>", "<p class=", "<p class ", "&#", "<p a='\"")
    for part in parts:
        for page in (part * (1_000_000 // len(part)), "<div>" * 50_000 + "</ul>" * 50_000 + part * 50_000 + ">"):
            started = time.process_time()
            html_text.main_text(page)
            assert time.process_time() - started < 10, part


def test_licence_notices(spark):
    plain = "The river runs past the old mill and the children play there all summer."
    rows = [(k, f"{plain} {k}\nNothing to see in line {k} of this text") for k in range(60)]
    rows += [(100, f"{plain}\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None), (103, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, family string")
    model = licences.learn_licences(docs)
    found = {(r.doc_id, r.paragraph_no, r.family) for r in licences.find_licences(docs, model).collect()}
    assert found == {(100, 1, "mit"), (101, 0, "apache")}
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_each_short_notice_is_reported_with_its_family(spark):
    notices = {
        "All rights reserved.": "proprietary",
        "Licensed under CC BY-NC 4.0.": "creative-commons",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
    }
    plain = "All the children have rights of their own, and the river runs past the old mill."
    rows = [(k, f"{plain} {k}\nNothing to see in line {k} of this text") for k in range(60)]
    rows += [(100 + k, f"{plain}\n{notice}") for k, notice in enumerate(notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.learn_licences(docs)).collect()
    assert sorted((r.paragraph, r.family) for r in found) == sorted(notices.items())


def test_words_of_notices_late_in_long_lines_are_no_notice(spark):
    rng = random.Random(1)

    def line():
        words = ["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(20)]
        return " ".join(words * 16) + " all seats reserved without rights"

    docs = spark.createDataFrame([(k, line()) for k in range(80)], "doc_id long, text string")
    assert licences.find_licences(docs, licences.learn_licences(docs)).count() == 0
