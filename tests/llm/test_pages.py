"""Page operators on small, made-up pages."""

import base64
import gzip
import hashlib
import time

import pytest

from curbside.llm import web_archives
from curbside.llm.page_text import extract, rendered


@pytest.mark.parametrize("version", [1, 2])
def test_archives_round_trip(spark, scratch, version):
    pages = [(1, "http://a/b c", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, "http://a", "same"), (5, None, "same"), (4, "x", "same"),
             (7, "y", None), (8, "z", ""), (9, "long", "ab " * 300_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archives.write_arc(df, f"{scratch}/arc", version)
    web_archives.arc_to_warc(spark, f"{scratch}/arc", f"{scratch}/warc")
    got = {r.page_id: r for r in web_archives.read_warc(spark, f"{scratch}/warc").collect()}
    latest = {html or "": i for i, _, html in sorted(pages)}
    for i, _, html in pages:
        data, last = (html or "").encode(), latest[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if last == i else ("revisit", last))
        assert got[i].payload == (data if last == i else None)
    assert len(got) == len(pages)


def test_empty_archive(spark, scratch):
    web_archives.write_arc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/arc")
    web_archives.arc_to_warc(spark, f"{scratch}/arc", f"{scratch}/warc")
    assert web_archives.read_warc(spark, f"{scratch}/warc").collect() == []


def test_arc_files_of_other_tools():
    about = b"1 0 Someone\nURL IP-address Archive-date Content-type Archive-length\n"
    body = b"HTTP/1.0 200 OK\r\n\r\nhello\n\nhttp://fake 1.2.3.4 20000101000000 text/html 5\n"
    file = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain %d\n%s\nhttp://a 1.2.3.4 19990102030405 text/html %d\n%s\n" % (
        len(about), about, len(body), body)
    for content in (file, gzip.compress(file)):
        (fields, found), = web_archives.arc_records(content)
        assert fields["URL"] == "http://a" and found == body


def test_odd_header_lines_of_archives():
    """Made-up lines: blanks in the address and content type, and one that is no header."""
    about = b"1 0 Someone\nURL IP-address Archive-date Content-type Archive-length\n"
    file = (b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain %d\n%s\n" % (len(about), about)
            + b"http://a/b c 1.2.3.4 19990102030405 text/html; charset=x 3\none\nnot a header\n"
            + b"http://b 1.2.3.4 19990102030405 text/html 3\ntwo\n")
    got = [(fields["URL"], fields["Content-type"], found) for fields, found in web_archives.arc_records(file)]
    assert got == [("http://a/b c", "text/html; charset=x", b"one"), ("http://b", "text/html", b"two")]


def test_time_of_unclosed_tags_grows_with_the_page():
    def seconds(n):
        begin = time.process_time()
        assert rendered("<b>x</i></p>" * n) == "x" * n
        return time.process_time() - begin
    seconds(1_000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_layout(spark):
    html = ("<title>t</title><p>a<p>b <b>c</b><ul><li>x<li>y<ol><li>1<li>2</ol></ul><table><tr><td>aa<td>b<tr><td>c<td>ddd</table>"
            "<div hidden>no</div><div style='display: none'>no</div><script>no</script><pre> k\n  l</pre>end<br>x &amp; y")
    assert rendered(html) == "a\n\nb c\n\n- x\n- y\n  1. 1\n  2. 2\n\naa  b\nc   ddd\n\n k\n  l\n\nend\nx & y"
    assert rendered("<ol start=3><li>a<li>b</ol><ol start=x><li>c</ol>") == "3. a\n4. b\n\n1. c"
    assert rendered("<div>" * 20_000 + "deep") == "deep" and rendered("</p></td>stray") == "stray"
    head = "<html><head><meta charset=utf-8><title>T</title>"
    assert [rendered(head + x) for x in ("<p>Text", "\n Text", "<script>no</script></head><p>Text", "<body>Text")] == ["Text"] * 4
    assert rendered("<p>a <textarea>one\ntwo</textarea>") == "a one\ntwo"
    rows = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")], "page_id long, html string")
    assert sorted((r.page_id or 0, r.text) for r in extract(rows).collect()) == [(0, ""), (1, "a"), (1, "a"), (2, "")]
