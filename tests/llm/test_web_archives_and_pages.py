"""WARC round trips and the main text of pages."""

import hashlib
import os
import time
import uuid
from collections import Counter

import pytest

from fundlens.llm import html_text, warc

MAGIC = "WARC/1.1\r\n"
#: A page that quotes a whole record, so that its text holds false boundaries.
QUOTED = f"<pre>{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n{MAGIC}</pre>" + "z" * 90


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(k, f"http://site/{k}", f"<p>page {k} {'word ' * (k % 50)}</p>") for k in range(300)]
    rows += [(1000 + k, "http://site/copy", "<p>" + "the same long page " * 9 + "</p>") for k in range(40)]
    rows += [
        (500, "http://site/quoted", QUOTED),
        (501, "http://site/quoted again", QUOTED),
        (502, None, None),
        (503, "", ""),
        (504, "line\r\nbreak", MAGIC),
        (505, "http://site/long", "ä\r\n\r\n" * 100_000),
        (506, "http://site/short", "short"),
        (507, "http://site/short", "short"),
        (None, "http://site/no-id", "a page without an id"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize("compression, split_bytes", [("gzip", "128m"), ("none", "20k")])
def test_archives_give_every_page_back(spark, pages, tmp_path, compression, split_bytes):
    path = str(tmp_path / uuid.uuid4().hex)
    warc.write_archives(pages.coalesce(2), path, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        records = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    firsts, want = {}, Counter()
    rows = pages.collect()
    for r in sorted((r for r in rows if r.page_id is not None), key=lambda r: r.page_id):
        firsts.setdefault(r.html or "", r.page_id)
    for r in rows:
        body = (r.html or "").encode()
        first = firsts.get(r.html or "", r.page_id) if len(body) >= 100 else r.page_id
        name = f"<urn:page:{'' if r.page_id is None else r.page_id}>"
        if first == r.page_id:
            want[name, "response", None, body, hashlib.sha256(body).hexdigest()] += 1
        else:
            want[name, "revisit", f"<urn:page:{first}>", b"", hashlib.sha256(body).hexdigest()] += 1
    found = Counter((r.record_id, r.record_type, r.refers_to, bytes(r.payload), r.stated_digest) for r in records)
    assert found == want


def test_what_follows_a_wrong_length_is_left_out(spark, tmp_path):
    def record(body, length):
        return f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <{body}>\r\nContent-Length: {length}\r\n\r\nx\r\n\r\n{body}\r\n\r\n"

    os.makedirs(tmp_path / "archives")
    (tmp_path / "archives/a.warc").write_bytes((record("one", 8) + record("two", 9) + record("three", 10)).encode())
    records = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert [r.record_id for r in records if r.record_id == "<one>"] == ["<one>"]
    assert "<three>" not in [r.record_id for r in records]


def test_no_pages_give_no_records(spark, pages, tmp_path):
    path = str(tmp_path / "empty")
    warc.write_archives(pages.where("false"), path)
    assert warc.read_archives(spark, path).collect() == []


ARTICLE = "The river was wide and the boats were on it for most of the day, as they had been."
CHINESE = "这条河很宽，白天的大部分时间里船只都在河上航行，就像从前一样，人们在岸边看着它们。"
FINNISH = "Joki oli leveä ja veneet olivat sillä suurimman osan päivästä, kuten ne olivat olleet aina ennenkin."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("plain words and no markup at all, but it is the text of the page and so to be kept", None),
        ("<nav><a href=/>Home</a></nav><article><h1>Boats &amp; rivers</h1><p>Short.</p></article><footer>us</footer>", "Boats & rivers\nShort."),
        (f"<article><p>One<br>two  \n three<p>{ARTICLE}<aside>Buy!</aside><div class='comments'>{ARTICLE}</div></article>", f"One two three\n{ARTICLE}"),
        (f"<script>var a = '<p>{ARTICLE}</p>'</script><style>p {{}}</style><!-- <p>{ARTICLE}</p> --><p>{ARTICLE}", ARTICLE),
        # Short blocks take the label of their neighbours.
        (f"<div><p>{ARTICLE}</p><p>A short line</p><p>{ARTICLE}</p></div>", f"{ARTICLE}\nA short line\n{ARTICLE}"),
        (f"<p>{ARTICLE}</p><ul class=menu><li>one</li></ul><p>Alone</p><ul class=menu><li>two</li></ul>", ARTICLE),
        (f"<nav>Menu</nav><h1>Boats</h1><p>{ARTICLE}</p><p>The end.</p><footer>us</footer>", f"Boats\n{ARTICLE}\nThe end."),
        (f"<nav>Menu</nav><p>{CHINESE}</p><footer>us</footer>", CHINESE),
        (f"<nav>Menu</nav><p>{FINNISH}</p><footer>us</footer>", FINNISH),
        # Names and forms don't drop what holds the page's main text.
        (f"<div class='content has-sidebar'><article>{ARTICLE}</article><div class=sidebar>{ARTICLE}</div></div>", ARTICLE),
        (f"<div id=page class='sidebar-left'><article>{ARTICLE}</article><div class=comments><article>{ARTICLE * 3}</article></div></div>", ARTICLE),
        (f"<form action=/><nav>Menu</nav><h1>Boats</h1><p>{ARTICLE}</p></form>", f"Boats\n{ARTICLE}"),
        (f"<p>{ARTICLE}</p><div class=comments><p>{ARTICLE * 3}</p></div>", ARTICLE),
        (f"<div class=ad>{ARTICLE}</div><article>Short.</article>", "Short."),
        (f"<article>{ARTICLE}</article><form>{ARTICLE}</form>", ARTICLE),
        ("<article>&lt;p&gt; is a tag &#228; &nbsp; &copy;</article>", "<p> is a tag ä ©"),
        ("<article><p>unclosed <b>bold<p>next", "unclosed bold\nnext"),
        (f"<div class='link-list'><a href=/a>{ARTICLE}</a></div>", ""),
        # An article's own headings and sections stay, whatever their ids and names say.
        (f"<article><h2 id=discussion>Discussion</h2><p>{ARTICLE}</p></article>", f"Discussion\n{ARTICLE}"),
        (f"<article><section id='related-work' class='related-work'><p>{ARTICLE}</p></section></article>", ARTICLE),
        ("<header>Site</header><article><header><h1>Boats</h1></header><p>Text</p></article>", "Boats\nText"),
        # Adverts within a sentence go without cutting it.
        ("<article><p>One <span class='ad'>Buy <b>now</b>!</span>two</p><div class=ad>Buy!</div></article>", "One two"),
        ('<article><p>A <a href="x" title="5" tall">link</a> here, "quoted"</p></article>', 'A link here, "quoted"'),
        (f"<app-page class=overlay><p>{ARTICLE}</p></app-page>", ARTICLE),
        ("<article><p title='a > b' class=\"x\">Text</p></article>", "Text"),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == (page if text is None else text)


def test_time_grows_in_proportion_to_unclosed_elements():
    def seconds(count):
        page = "<article>" + "<font color=red>word " * count
        start = time.perf_counter()
        assert len(html_text.main_text(page)) == 5 * count - 1
        return time.perf_counter() - start

    seconds(1000)
    assert min(seconds(80_000) for _ in range(3)) < 40 * max(seconds(8_000) for _ in range(3))


def test_pages_of_any_length_and_repeated_rows(spark):
    long = f"<article>{'<p>' + ARTICLE + '</p>'}" * 20_000
    rows = [(1, "u", long), (1, "u", long), (None, None, None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.url, len(r.text)) for r in found) == {(1, "u", 20_000 * (len(ARTICLE) + 1) - 1): 2, (None, None, 0): 1}
