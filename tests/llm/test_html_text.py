"""Main text of made-up pages whose article text is known."""

from __future__ import annotations

from corpus import sentence

from sensorqa.llm.dom import align, numbered, parse, slots_of
from sensorqa.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header class="top">Site</header>
<nav><ul><li><a href="/a">{menu}</a></li></ul></nav><div class="ad">{menu} buy</div><div class="cookie-notice">We use cookies</div>
<div class=wrap><div class="story">{story}<div class=line>Printed from our site</div></div><form>Name <input></form>
<section id="comments"><p>{menu} said</p></section></div><aside>More</aside><footer>&copy; {menu}</footer><script>var t="</p>";</script>"""


def pages(n, host="a.example"):
    """Pages without article elements: only the varying places tell the story from the fixed line."""
    rows, want = [], {}
    for i in range(n):
        story = [sentence(i * 10 + k, 8) for k in range(1 + i % 4)]
        want[i] = "\n\n".join(story)
        rows.append((i, f"https://{host}/{i}", PAGE.format(menu=sentence(i, 2), story="".join(f"<p>{s}" for s in story)), None))
    return rows, want


SCHEMA = "page_id long, url string, html string, host string"


def test_varying_places_are_content_and_constant_ones_template(spark):
    rows, want = pages(30)
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_constant_parts_of_an_article_stay(spark):
    rows, want = [], {}
    for i in range(40):
        a, b, advert = sentence(i, 9), sentence(i + 500, 9), sentence(i + 900, 2)
        kind, shown = i % 4, f"<h1>{a}</h1><h2>Summary</h2><p>{b}</p>"
        same = f"<p>{sentence(1, 30)}</p>"
        rows.append((i, f"https://h{kind}.example/{i}", (f"<article>{shown}</article>", f"<div>{shown}</div>", f"<div>{advert}</div><article>{same}</article>",
                                                         f"<div>{advert}</div><section>{same}</section>")[kind], None))
        want[i] = (f"{a}\n\nSummary\n\n{b}", f"{a}\n\nSummary\n\n{b}", sentence(1, 30), f"{advert}\n\n{sentence(1, 30)}")[kind]
    assert {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_odd_pages_and_copies(spark):
    same = "<article><h1>One</h1><p>Two</article>"
    rows = [(i, "http://copies.example/x", same, None) for i in range(20)]
    rows += [(100, None, None, None), (101, None, "", "x"), (102, "no address", "plain &amp; simple\n text", None), (None, "http://z.example", "<b>x", None),
             (103, "http://copies.example/y", "<article><p>Other</p></article>", None), (104, "//h", "<div " + "a" * 50_000, None)]
    out = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.page_id: r.text for r in out}
    assert len(out) == len(rows)
    assert all(got[i] == "One\n\nTwo" for i in range(20))
    assert (got[100], got[101], got[102], got[None], got[103]) == ("", "", "plain & simple text", "x", "Other")
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_references_and_missing_end_tags():
    html = "<body><article><header><h1>A&nbsp;&lt;b&gt;</h1></header><p><b>x<br>y<p>z<!-- no --><ul><li>1<li>2</ul><div class='share'>no</div>tail</article><p>out"
    assert main_text(html) == "A <b>\n\nx y\n\nz\n\n1\n\n2\n\ntail"
    assert main_text("<main>in<nav>no</nav></main>out") == "in"
    assert main_text("<p title='a>b'>q</p><script>if (a<b) '</p>'</script>r") == "q\n\nr"


def test_a_self_closed_drawing_ends_at_its_tag():
    assert main_text("<svg class='i' viewBox='0 0 1 1'/><article><p>a <math/>b<svg><path d='x'/></svg> c</article>") == "a b c"


def test_names_of_the_page_frame_do_not_hide_the_article():
    for page in ("<body class='has-sidebar'><article class='post no-comments'>{}</article>", "<main class='overflow-hidden'>{}</main>",
                 "<body class='sidebar'><div class='modal'><form><article class='related'>{}</article></form></div>", "<div class='no-ads'>{}</div>"):
        assert main_text(page.format("<p>text<div class='cookie-notice x'>no</div><div class='share'>no</div>")) == "text"
    assert main_text("<article>text</article><div id='comments'><article>no</article></div>") == "text"


def test_alignment_keeps_order_and_folds_repeats():
    a, b = (slots_of([parse(h)[0]], "") for h in ("<div class=x>1</div><p>2<p>3<div>4</div>", "<p>2<div>4</div><h1>5</h1>"))
    assert [x.label for x, _ in align(a, b)] == ["", "p ", "div "]


def test_deep_and_wide_pages_keep_their_whole_text(monkeypatch):
    deep = "<div>" * 5000 + "<article>" + "<div>" * 5000 + "<p>inside</p>" + "</div>" * 5000 + "last</article>"
    wide = "".join(f"<p class='k{i % 7} n{i}'>w{i}</p>" for i in range(5000))
    for page, text in ((deep, "inside\n\nlast"), (f"<article>{wide}</article>", "\n\n".join(f"w{i}" for i in range(5000))),
                       (f"<section>{wide}</section>", "\n\n".join(f"w{i}" for i in range(5000)))):
        assert main_text(page) == text
        assert main_text(page, page.replace("w1", "v1"), frozenset({9})) == text


def test_large_outlines_align_in_one_pass():
    html = "".join(f"<div class=c{i % 5}><p>{i}</p><ul><li>x</ul></div>" for i in range(60))
    a, b = slots_of([parse(html)[0]], ""), slots_of([parse(html + "<hr>")[0]], "")
    assert [(x.label, id(x)) for x, _ in align(a, b)] == [(y.label, id(x)) for x, y in zip(numbered(a), numbered(b))]
    rest = "".join(f"<div class=c{i}>{i}</div>" for i in range(600))
    a, b = slots_of([parse("<p>moved</p>" + rest)[0]], ""), slots_of([parse(rest + "<p>moved</p>")[0]], "")
    assert [x.label for x, _ in align(a, b)] == ["", *[f"div c{i}" for i in range(600)]]


def test_names_and_open_controls_do_not_hide_article_text():
    assert main_text("<article><div id='search'>Search theory</div></article>") == "Search theory"
    assert main_text("<article><h1>T</h1><div class='widget'><p>body</p></div></article>") == "T\n\nbody"
    assert main_text("<article><div class='related'>All of it</div></article>") == "All of it"
    assert main_text("<article>a<button>b<p>c</p></article>") == "ab\n\nc"
    assert main_text("<button>x<article>a <button>b</button>c<select><option>d</select><video>e</article>") == "a ce"


def test_an_article_repeated_on_all_pages_is_template(spark):
    """Only the wrapper can tell the house notice from the story, since both are article elements."""
    rows = [(i, f"https://n.example/{i}", f"<article class=x>{sentence(7, 20)}</article><div>-</div><article class=y><p>{sentence(i, 5)}</article>", None) for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: sentence(i, 5) for i in range(30)}
