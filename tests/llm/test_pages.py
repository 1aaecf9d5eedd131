import base64
import hashlib

import zstandard

from boundshift.llm import warc
from boundshift.llm.html_density import extracted, main_text

STORY = "The council met on Monday and spoke about the bridge for a long time, then it voted."


def page(article, around=True):
    extra = ('<header><h1>Daily</h1></header><nav><ul><li><a href="/a">Home</a></ul></nav><div class="cookie-notice">We use cookies ' + "on all pages " * 20 + "</div>") * around
    return f'<html><head><title>T</title><script>var p="</p>";</script></head><body>{extra}{article}<aside>More</aside><footer>&copy; {"Long imprint " * 30}</footer></body></html>'


def test_article_without_its_surroundings():
    html = page(f'<article><h1>Bridge &amp; road</h1><p>{STORY}<br>Second <b>line</b>.<p>Short.<ul><li>One<li>Two</ul><section class="comments"><p>{STORY * 9}</p></section><form>Mail</form></article>')
    assert main_text(html) == f"Bridge & road\n{STORY} Second line.\nShort.\nOne\nTwo"


def test_article_without_marks_of_its_own():
    html = page(f'<div class="page"><div><a href="/1">One</a> <a href="/2">Two</a> <a href="/3">Three</a></div><div><h2>Bridge</h2><p>{STORY}</p><p>{STORY}</p></div></div>')
    assert main_text(html) == f"Bridge\n{STORY}\n{STORY}"


def test_short_section_beside_a_long_one():
    long, short = STORY * 5, "The bridge opens in May, the mayor said on Tuesday evening."
    first = f'<div><p>{long} <a href="/b">How every member of the council voted on it</a></p>{f"<p>{long}</p>" * 9}</div>'
    second = f"<div><h2>Opening</h2><p>{short}</p><p>{short}</p></div>"
    text = "\n".join([f"{long} How every member of the council voted on it", *[long] * 9, "Opening", short, short])
    links = '<div><p><a href="/1">One more story</a></p><p><a href="/2">Another story</a></p></div>'
    assert main_text(page(f"<div>{first}{second}{links}</div>")) == text
    assert main_text(page(f"<div><div>{first}</div>{second}{links}</div>")) == text


def test_names_that_mislead():
    parts = f'<h1>Bridge</h1><p>{STORY}</p><h2 id="sharing-data">Sharing data</h2><p>{STORY}</p>'
    text = f"Bridge\n{STORY}\nSharing data\n{STORY}"
    section = f'<section id="navigation"><h2>Navigation</h2><p>{STORY}</p></section><div class="social-history"><p>{STORY}</p></div><div class="share"><a href="/s">Share</a> this</div>'
    assert main_text(page(f"<article>{parts}{section}</article>")) == f"{text}\nNavigation\n{STORY}\n{STORY}"
    comments = f'<div class="comments"><p>{STORY * 3}</p><p>{STORY * 9}</p></div>'
    for wrapper in ('<div class="has-sidebar">{}</div>', '<form action="/">{}</form>', '<form><div class="menu-open">{}</div></form>'):
        assert main_text(page(wrapper.format(f'<div>{parts}</div><div class="sidebar"><p>{STORY}</p></div>{comments}'))) == text
    assert main_text(page(f"<div>{parts}</div>{comments}")) == text
    assert main_text(page(f'<div class="ad"><p>{STORY}</p></div><article><h1>Bridge</h1><p>Short.</p></article><div class="banner"><p>{STORY}</p></div>')) == "Bridge\nShort."


def test_stray_quotes_and_notices():
    notes = "".join(f'<div class="{name}"><p>{STORY}</p></div>' for name in ("notice", "banner", "promotion"))
    article = f"<article><p><a title=Bob's href=x>Bob</a> said so.</p><p>{STORY}</p>{notes}<p title = \"a > b\">{STORY}</p></article>"
    assert main_text(page(article)) == f"Bob said so.\n{STORY}\n{STORY}"


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<", "a < b", "<p>x", "<script>x", "&am", "<!-- x", "<p>a<p" )] == ["", "", "<", "a < b", "x", "", "&am", "", "a"]
    assert main_text("<div>" * 3000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", "<p>a&nbsp; b", "old"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert {tuple(r) for r in extracted(pages).collect()} == {(1, "u", "a b", 3), (None, None, "", 0)}


def test_archives_round_trip(spark):
    html = [page(f"<article><p>{STORY * (i % 7)}</p></article>") for i in range(60)] + [None, "", "é🙂\r\n\r\n", "x" * 300_000]
    rows = [(100 - i, f"http://example.org/{i}", h) for i, h in enumerate(html)] + [(None, None, "no id")]
    folder = warc.new_archive_folder(spark)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder)
    got = {r.page: r for r in warc.read_archives(spark, folder).collect()}
    firsts = {}
    for i, _, h in sorted(rows[:-1]):
        firsts.setdefault(h or "", i)
    assert len(got) == len(rows)
    for i, url, h in rows[:-1]:
        r, data, first = got[str(i)], (h or "").encode(), firsts[h or ""]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if first == i else ("revisit", str(first), None))
    assert got[""].record_type == "response"


def test_archive_is_made_of_plain_frames(spark):
    folder = warc.new_archive_folder(spark)
    warc.write_archives(spark.createDataFrame([(1, "u", "<p>x")], "page_id long, url string, html string").coalesce(1), folder)
    data = bytes(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).orderBy("length", ascending=False).first().content)
    assert data[:4] == (0x184D2A5D).to_bytes(4, "little")
    size = int.from_bytes(data[4:8], "little")
    packed = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    assert packed.decompressobj().decompress(data[8 + size + 9 :]).startswith(b"WARC/1.1\r\nWARC-Type: response")
    empty = warc.new_archive_folder(spark)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0
