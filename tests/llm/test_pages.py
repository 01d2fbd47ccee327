import base64
import hashlib
import uuid

import pytest

from feewise.llm.archive import original_records, read_archive, write_archive
from feewise.llm.html_text import extract, main_text
from feewise.session import storage_root

ARTICLE = "<article><h1>Title</h1><p>One &amp;\n two<br>three.<p>Four<b>teen</b> words.</article>"
PAGE = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
<div class="ad">Buy</div>{ARTICLE}<div class="comments"><p>{"Nice! " * 200}</p></div><form>Name</form><footer>Foot</footer>"""


def test_article_text_without_what_surrounds_it(spark):
    rows = [(1, "http://a.org/1", PAGE), (2, "http://a.org/2", None), (3, None, PAGE), (4, "http://a.org/3", ""), (5, "x", "plain")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    text = "Title\nOne & two three.\nFourteen words."
    assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == {1: text, 2: "", 3: text, 4: "", 5: "plain"}
    assert main_text(pages.limit(0)).count() == 0


def test_a_host_agrees_on_its_container(spark):
    usual = '<body><div class="post-{0}"><p>Words of page {0}.</p></div><div class="extra"><p>Small</p></div>'
    odd = '<body><div class="post-9"><p>Few.</p></div><div class="extra"><p>Much more text than in the post.</p></div>'
    rows = [(i, f"http://b.org/{i}", usual.format(i)) for i in range(5)] + [(9, "http://b.org/9", odd)]
    got = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got}[9] == "Few."
    assert extract(odd, None) == "Much more text than in the post."


def test_wrappers_named_after_what_they_hold_keep_the_article():
    text = "<h1>Title</h1><p>Some words of the article.</p>"
    comments = f'<div class="comments"><p>{"Nice! " * 200}</p></div>'
    for name in ("content has-sidebar", "no-sidebar", "page with-banner", "sidebar-layout"):
        for inner in (text, f"<article>{text}</article>", f"<main>{text}</main>"):
            page = f'<body><div class="{name}">{inner}{comments}<div class="sidebar">Links</div></div><div class="ad">Buy</div>'
            assert extract(page, None) == "Title\nSome words of the article."
    thread = '<div class="comments"><article class="comment">' + "Nice! " * 200 + "</article></div>"
    assert extract(f'<body><div class="post">{text}</div>{thread}', None) == "Title\nSome words of the article."
    related = '<div class="related"><article><h1>Other</h1><p>' + "Teaser. " * 50 + "</p></article></div>"
    assert extract(f"<body><article>{text}</article>{related}", None) == "Title\nSome words of the article."


def test_title_lead_and_later_parts_belong_to_the_article():
    body = '<div class="body"><p>' + "Long part. " * 20 + "</p></div>"
    post = f'<div class="post"><h1>Title</h1><p>Lead.</p>{body}<div class="more"><p>The end.</p></div></div>'
    text = "Title\nLead.\n" + ("Long part. " * 20).strip() + "\nThe end."
    assert extract(f'<body><div class="top">Site</div>{post}<div class="other">Elsewhere</div>', None) == text
    assert extract(f'<body><form action="/" id="all">{post}<div class="ad">Buy</div></form>', None) == text
    assert extract(f"<body>{post}<form><p>Your name</p></form>", None) == text


def test_a_self_closing_drawing_hides_nothing():
    assert extract('<p>One <svg class="i"/>two <math/>three.</p><svg><text>no</text></svg><p>Four.</p>', None) == "One two three.\nFour."


def test_records_come_back_whole_and_payloads_are_kept_once(spark):
    html = {1: "same", 2: "same", 3: "other é", 4: None, 5: "", 6: "same"}
    pages = spark.createDataFrame([(i, f"http://c.org/{i}\nx", h) for i, h in html.items()], "page_id bigint, url string, html string")
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    write_archive(pages, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    archive = read_archive(spark, path)
    got = {r["page_id"]: r for r in archive.collect()}
    last = {1: 6, 2: 6, 3: None, 4: 5, 5: None, 6: None}
    for i, h in html.items():
        data = (h or "").encode()
        assert bytes(got[i]["payload"]) == data and got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == ("revisit" if last[i] else "response", last[i])
    for record in original_records(archive).collect():
        header, _, block = bytes(record["record"]).partition(b"\r\n\r\n")
        size = int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert len(block) == size + 4 and block.endswith(b"\r\n\r\n")


def test_a_damaged_payload_stops_the_job(spark):
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    rows = spark.createDataFrame([("0" * 64, b"x", 1, b"h")], "digest string, payload binary, response bigint, header binary")
    rows.select("digest", "payload", "response").write.parquet(f"{path}/payloads")
    rows.select("digest", "header").write.parquet(f"{path}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, path).select("payload_digest").collect()
