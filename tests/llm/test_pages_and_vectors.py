"""Page texts, archives and vector search on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from recfeed.llm.html_text import extract_text, main_text
from recfeed.llm.shared import shared_folder
from recfeed.llm.top_scores import top_scores
from recfeed.llm.warc import read_archives, read_record, write_archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p><b>First<br>line   here<p>Sh.</p><form><p>mail</form><ul><li>one<li>two</ul>
<section id=comments><p>A reader comment that is rather long, longer than the article itself in fact.</p></section></article>
<aside>More</aside><footer>&copy; 2020</footer>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "A & B\n\nFirst line here\n\nSh.\n\none\n\ntwo"


def test_page_without_an_article_keeps_its_dense_region():
    page = "<div class=menu><a>x</a></div><div><p>Long text that is the content of this page, with more words.</p><p>Short.</p></div><div><a>a</a><a>b</a></div>"
    assert main_text(page) == "Long text that is the content of this page, with more words.\n\nShort."


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div id="page" class="no-sidebar"', 'div class="elementor-widget-container"', 'form id="page-form"'])
def test_wrappers_of_the_whole_page_stay(wrapper):
    page = f"<{wrapper}><div class=site-footer>Imprint</div>{PAGE}</{wrapper.split()[0]}>"
    assert main_text(page) == main_text(PAGE)
    plain = f"<{wrapper}><p>Long text that is the content of this page, with more words.</p><form><p>Your mail</p></form></{wrapper.split()[0]}>"
    assert main_text(plain) == "Long text that is the content of this page, with more words."


def test_short_section_amid_plain_divs_stays():
    sections = [[10, 400, 350], [10, 60, 50], [10, 45, 55], [10, 500, 420], [10, 40]]
    lines = [["x" * size for size in section] for section in sections]
    page = "".join(f"<div>{''.join(f'<p>{line}</p>' for line in section)}</div>" for section in lines)
    assert main_text(page) == "\n\n".join(line for section in lines for line in section)


LINKS = "<div><ul>" + "".join(f"<li><a href='/{n}'><span>Tag {n}</span></a></li>" for n in range(6)) + "</ul></div>"
PLAIN = "<div><ul>" + "".join(f"<li>Six more words of item {n}</li>" for n in range(6)) + "</ul></div>"
SECTION = "<div><h2>Heading</h2><p>A paragraph of the article, as long as most others are here.</p><p>Another one that is about equally long.</p></div>"


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_ratio_of_text_to_tags_tells_text_from_links(element):
    """The same elements without any name: a list of links after the text goes, a list of sentences stays."""
    text = main_text(f"<{element}>{SECTION * 2}</{element}>")
    assert text.count("Heading") == 2
    assert main_text(f"<{element}>{SECTION * 2}{LINKS}</{element}>") == text
    assert main_text(f"<{element}>{LINKS}{SECTION * 2}</{element}>") == text
    assert main_text(f"<{element}>{SECTION * 2}{PLAIN}</{element}>").endswith("of item 5")


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>unclosed <b>bold", "<!-- open", "<article></article>", "&#0;&bogus;<p>x", "<div>" * 3000 + "deep"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit("replaced"))
    found = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert [found[n] for n in (0, 1, 2, 3, 5, 7)] == ["", "", "plain text", "unclosed bold", "", "deep"]
    assert len(found) == len(pages)


def test_archives_return_every_page(spark):
    texts = ["same", None, "same", "", "é" * 2_000_000, "same", "other\r\n\r\nbody"]
    pages = spark.createDataFrame([(n, f"http://example.com/ä {n}" if n else None, t) for n, t in enumerate(texts)], "page_id long, url string, html string")
    index = write_archives(pages.repartition(3), shared_folder(spark, "archives"))
    rows = {r.record_id: r for r in read_archives(index).collect()}
    first = {}
    for n, text in enumerate(texts):
        payload = (text or "").encode()
        own, r = first.setdefault(payload, n), rows[n]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, payload) if own == n else ("revisit", own, None))
    place = index.where("record_id = 6").first()
    assert read_record(place.path, place.frame, place.offset) == tuple(rows[6])
    with open(place.path.removeprefix("file://"), "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")
    assert read_archives(write_archives(pages.limit(0), shared_folder(spark, "archives"))).count() == 0


def test_archives_hold_every_payload_of_a_repeated_id(spark):
    pages = spark.createDataFrame([(1, "u", "first"), (2, "u", "first"), (2, "u", "other")], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, shared_folder(spark, "archives"))).collect()
    assert sorted((r.record_id, r.record_type, r.payload or b"") for r in rows) == [(1, "response", b"first"), (2, "response", b"other"), (2, "revisit", b"")]


def test_top_scores_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centers = pick.integers(-20, 20, (5, 8))
    vectors = [(centers[pick.integers(5)] + pick.integers(-3, 4, 8)).tolist() for _ in range(900)]
    vectors[10:20] = [vectors[3]] * 10
    rows = [*enumerate(vectors), (1000, None), (1001, [1, None] + [0] * 6), (5, vectors[5]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(top_scores(table, table.where("vec_id % 20 = 0"), 7).collect())
    matrix, want = np.array(vectors), []
    for q in range(0, 900, 20):
        scores = matrix @ matrix[q]
        best = [j for j in np.lexsort((np.arange(900), -scores)).tolist() if j != q][:7]
        want += [(q, rank + 1, j, int(scores[j])) for rank, j in enumerate(best)]
    assert [tuple(r) for r in found] == want
    few = table.where("vec_id in (0, 1, 2)")
    assert top_scores(few, few.where("vec_id = 0"), 7).count() == 2
    assert top_scores(few.limit(0), few.limit(0), 7).count() == 0
