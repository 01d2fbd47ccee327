"""Made-up saved report pages: parsing rules of the page extractions."""

from datetime import datetime
from unittest.mock import patch

from feewise.plans import portal
from feewise.sources.html import _PageParser, parse_page

PAGE_SCHEMA = "page_id string, report string, url string, fetched_at timestamp, html string"
URL = "https://portal.example/reports/receipts?academic_years_id={}&page=1"

HEADER = ("<tr><td>S.No</td><td>Receipt No.</td><td>Class/Sec</td><td>Student Number</td><td>Student Name</td>"
          "<td>Date Added</td><td>-</td><td>Activity Fee</td><td>TERM FEE 1</td><td>TERM FEE 2</td>"
          "<td>Total Received Amount</td></tr>")


def _row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def test_parse_page_decodes_entities_and_closes_open_tags():
    blocks = parse_page("<p>Hello &amp; bye</p><table class='x'><tr><th> A </th><td>b&#97;<tr><td> c </table>")
    assert blocks[0] == ("text", None, None, None, None, None, "Hello & bye")
    rows = [b for b in blocks if b[0] == "row"]
    assert rows[0][3:6] == (0, True, ["A", "ba"])
    assert rows[1][3:6] == (1, False, ["c"])
    assert rows[0][2] == "x"


def test_plain_rows_are_taken_whole_only_where_they_are_rows():
    plain = "<tr><td> 1 &amp; 2</td><td></td></tr>\n"
    inner = f"<table>{plain}<tr><td>a<table>{plain}</table></td></tr>{plain}<tr><td>open{plain}</table>"
    pages = [plain, inner, f"x &am{inner}", f"<table><!-- {plain} --></table>{plain}", f"<script>'{plain}'\n</script>{inner}", f"<p title='{plain}'>{inner}"]
    for page in pages:
        whole = _PageParser()
        whole.feed(page)
        assert parse_page(page) == whole.finish()

    tags = []
    with patch.object(_PageParser, "handle_starttag", lambda self, tag, attrs, old=_PageParser.handle_starttag: (tags.append(tag), old(self, tag, attrs))):
        assert len(parse_page(f"<table>{plain * 100}</table>")) == 100
    assert tags == ["table"]


def test_receipts_sections_cut_minimum_and_wide_rows(spark):
    html = (
        "<div><b>Account Name: SCHOOL FEE ACCOUNT</b></div><div>Payment Mode: CASH</div><table>" + HEADER
        + _row(1, "R1", "I - A", "1001", "A&#97;", "05-08-2024", "", 0, 1200, 0, "1,200")
        + _row(2, "R2", "I - A", "1002", "B", "05-08-2024", "", 399, 0, 0, 399)
        + _row(3, "R3", "I - A", "1003", "C", "05-08-2024", "", 400, 0, 0, 400, "extra")
        + _row("Totals", "", "", "", "", "", "", "", "", "", "1,999") + "</table>"
        + "<div><b>Account Name:</b></div><div>ACTIVITY ACCOUNT</div><table>" + HEADER
        + _row(1, "R4", "I - A", "1004", "D", "06-08-2024", "", 400, 0, 0, 400)
        + _row(2, "R5", "I - A", "", "E", "06-08-2024", "", 400, 0, 0, 400)
        + _row(3, "R6", "I - A", "1006", "F", "31-02-2024", "", 400, 0, 0, 400) + "</table>"
        + "<h4>CANCELLED RECEIPTS</h4><table>" + HEADER + _row(1, "R9", "I - A", "1009", "G", "06-08-2024", "", 0, 900, 0, 900)
        + "</table>"
    )
    # The refetched copy (later fetched_at) is the one that counts.
    pages = spark.createDataFrame(
        [("p1", "receipts", URL.format(1), datetime(2024, 8, 7), "<table></table>"),
         ("p2", "receipts", URL.format(1), datetime(2024, 8, 8), html)],
        PAGE_SCHEMA,
    )
    got = {r["receipt_no"]: r for r in portal.receipts_collection(pages).collect()}
    assert set(got) == {"R1", "R4"}
    assert got["R1"]["account_name"] == "SCHOOL FEE ACCOUNT" and got["R1"]["payment_mode"] == "CASH"
    assert int(got["R1"]["received_amount"]) == 1200 and got["R1"]["academic_year_id"] == 1
    assert got["R4"]["account_name"] == "ACTIVITY ACCOUNT" and got["R4"]["payment_mode"] == "Unknown"
    rejects = portal.receipts_rejects(pages).collect()
    assert [r["cells"][1] for r in rejects] == ["R3"]


def test_unknown_portal_year_fails(spark):
    import pytest

    pages = spark.createDataFrame([("p1", "receipts", URL.format(3), datetime(2024, 8, 7), "<p>x</p>")], PAGE_SCHEMA)
    with pytest.raises(Exception, match="academic_years_id"):
        portal.receipts_collection(pages).collect()
