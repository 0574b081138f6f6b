"""Saved HTML pages rendered from known rows parse back to those rows."""

import datetime as dt
from tenureflow.plans import period_pages as per

FETCHED = dt.datetime(2021, 1, 1)
COLOUR = {"Republican": "#FFB6B6", "Democratic": "#B0CEFF"}


def _period_page(rows, presidents):
    """A made-up period page: a legend table, the wikitable, then a notes table."""
    out = ['<html><body><!-- <table class="wikitable"><tr><td>commented out</td></tr></table> -->',
           '<table class="infobox"><tr><td>Legend</td><td style="background:#FFB6B6">R</td></tr></table>',
           '<table class="wikitable sortable">',
           '<tr><th>Congress</th><th>Years</th><th>S</th><th>D</th><th>R</th><th>I</th><th>V</th>'
           '<th>H</th><th>D</th><th>R</th><th>I</th><th>V</th><th>President</th></tr>']
    for i, r in enumerate(rows):
        title, start, sen, sd, sr, si, si_colour, hs, hd, hr, hi = r
        ind = f'<td style="background:{COLOUR[si_colour]}">{si}</td>' if si_colour else f"<td>{si}</td>"
        cells = (f"<td>{title}</td><td>{start}–{start + 2}</td><td>{sen}</td><td>{sd}</td><td>{sr}</td>{ind}"
                 f"<td></td><td>{hs}</td><td>{hd}</td><td>{hr}</td><td>{hi}</td><td></td>")
        if i in presidents:
            name, party = presidents[i]
            cells += f'<td rowspan="2" style="background:{COLOUR[party]}">{name}<sup>[n]</sup></td>'
        out.append(f"<tr>{cells}</tr>")
    out.append('</table><p>Notes</p><table class="wikitable"><tr><td>1901–1903</td><td>x</td></tr></table>')
    out.append("</body></html>")
    return "\n".join(out)


def _period_rows():
    rows = []
    for k, start in enumerate(range(1897, 2023, 2)):
        sd, sr = 40 + k % 7, 45 - k % 5
        rows.append([f"{k + 55}th", start, 100, sd, sr, 2 if k % 3 == 0 else "", None, 400, 200, 190, 1])
    rows[3][0] = "58th "                       # trailing space in a title
    rows[4][3] = "28[f]"                       # footnote mark
    rows[5][4] = "—"                           # dash
    rows[6][3] = "50/49"                       # two numbers
    rows[7][5], rows[7][6] = 2, "Democratic"   # independents caucusing with Democrats
    rows[8][5] = "-3"
    rows[9][9] = "&nbsp;"
    return rows


def _pages(spark, html_by_id):
    return spark.createDataFrame([(pid, f"https://pages.invalid/{pid}", FETCHED + dt.timedelta(days=pid), h)
                                  for pid, h in html_by_id.items()],
                                 "page_id long, url string, fetched_at timestamp, html string")


def test_build_congress_slices_carries_and_derives(spark):
    rows = _period_rows()
    presidents = {0: ("Pres A", "Republican"), 3: ("Pres B", "Democratic"), 10: ("Pres C", "Republican")}
    patches = spark.createDataFrame([("62nd", "senate_democrats", "47"), ("999th", "senate_democrats", "1")],
                                    "title string, field string, value string")
    got = {r.title: r for r in per.build_congress(_pages(spark, {7: _period_page(rows, presidents)}), patches).collect()}
    assert min(r.start_year for r in got.values()) == 1901
    assert max(r.start_year for r in got.values()) == 2019
    assert len(got) == (2019 - 1901) // 2 + 1
    r = got["57th"]                            # 1901, president carried from the row of Pres A
    assert (r.president, r.party_of_president) == ("Pres A", "Republican")
    assert got["58th"].president == "Pres B" and got["58th"].party_of_president == "Democratic"
    assert got["59th"].senate_democrats == 28
    assert got["60th"].senate_republicans == 0
    assert got["61st" if "61st" in got else "61th"].senate_democrats == 0
    r = got["62th"] if "62th" in got else got["62nd"]
    assert r.senate_independents == 2 and r.senate_dem_caucus == r.senate_democrats + 2
    assert got["63th"].senate_independents == 0 and got["64th"].house_republicans == 0
    for r in got.values():
        d, rep = r.senate_dem_caucus, r.senate_rep_caucus
        assert r.senate_majority_party == ("Democratic" if d > rep else "Republican" if rep > d else r.party_of_president)
        margin = rep - d if r.party_of_president == "Republican" else d - rep
        assert r.president_party_senate_majority == margin
        assert abs(r.president_party_senate_majority_perc - margin / r.total_senators) < 1e-12


def test_patches_replace_fields_by_title(spark):
    rows = _period_rows()
    presidents = {0: ("Pres A", "Republican")}
    page = _pages(spark, {1: _period_page(rows, presidents)})
    patches = spark.createDataFrame([("57th", "senate_democrats", "47"), ("57th", "house_independents", "9"),
                                     ("999th", "senate_democrats", "1")], "title string, field string, value string")
    r = [x for x in per.build_congress(page, patches).collect() if x.title == "57th"][0]
    assert (r.senate_democrats, r.house_independents) == (47, 9)
    assert r.senate_dem_caucus == 47


def test_latest_page_wins(spark):
    rows = _period_rows()
    old = _period_page(rows, {0: ("Old", "Republican")})
    new = _period_page(rows, {0: ("New", "Republican")})
    patches = spark.createDataFrame([], "title string, field string, value string")
    got = per.latest_congress(_pages(spark, {1: old, 2: new}), patches)
    assert "page_id" not in got.columns
    assert {r.president for r in got.collect()} == {"New"}


def _nomination_page():
    # Made-up presidents, nominees and courts.
    return """<html><body><h1>Unsuccessful nominations</h1>
<table border="1">
<tr><td colspan="5">Ann (A) Ash (1901-1909)</td></tr>
<tr><th>Congress</th><th>Nominee</th><th>Court</th><th>Nomination Date</th><th>Outcome</th></tr>
<tr><td>57th (1901-1903)</td><td>Bo Elm (1)</td><td>Court One </td><td>March 4, 1902</td><td>Withdrawn</td></tr>
<tr><td>&nbsp;</td><td>Cy Oak</td><td>Court Two</td><td>August 5, 1902 (recess appointment)</td><td>Rejected</td></tr>
<tr><td>58th (1903-1905)</td><td>Di &amp; Fir</td><td>Court One</td><td>March, 4,  1904</td><td>Tabled</td></tr>
</table>
<table border="1">
<tr><td colspan="5">Ed Yew Jr. (1909-1913)</td></tr>
<tr><th>Congress</th><th>Nominee</th><th>Court</th><th>Nomination Date</th><th>Outcome</th></tr>
<tr><td> </td><td>Fay Ash</td><td>Court Three</td><td>n.d.</td><td>No action</td></tr>
<tr><td>117th (2021-present)</td><td>Gus Elm</td><td>Court Three</td><td>May 1, 2021</td><td>Pending</td></tr>
<tr><td>only four</td><td>cells</td><td>here</td><td>x</td></tr>
</table></body></html>"""


# Made-up pages in valid but sloppy HTML: no end tags, a table in a cell, a full-width note.
SLOPPY = """<table class="wikitable sortable"><tbody><tr><th>Title<th>Years
<tr><td colspan=9>A note over the whole width
<tr><td>57th<td>1901–1903<td>90<td>30<td>55<td style="background:#FFB6B6;">5<td><td>357<td>151<td>200<td>6<td>
<td style="color:black; background: #ffb6b6;">Pres A
<tr><td>58th<td>1903–1905<td>90<table><tr><td>inner</td></tr><tr><td> text</td></tr></table><td>33<td>57<td style="background:#123456">0<td>
<tr><td>116th<td>2019–2021<td>100<td>45<td>53<td>2</table>
<table class="wikitable"><tr><td>later</table>"""
