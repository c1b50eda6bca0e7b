from __future__ import annotations

import random

from tests.llm.cases import prose
from wellspring.llm.html_text import extract_text


def _pages(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"page_id long, url string, html string{extra}")


def _texts(df):
    out = {r["page_id"]: r for r in df.collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in out.values())
    return {i: r["text"] for i, r in out.items()}


def test_articles(spark):
    inside = {
        "<h1>A &amp; B</h1><p>one\n  two<br>three</p>": "A & B\none two three",
        "<p><b>open <i>tags<br><p>next &lt;p&gt;": "open tags\nnext <p>",
        "<div class='ad-box'>buy</div><p>a<b>b</b>c": "abc",
        "<div class='no-sidebar'>x</div><section id=comments><p>hi</section><ul><li>1<li>2</ul>": "x\n1\n2",
        "<script>if (a</p>b) '<p>'</script><style>p{}</style><!-- <p>no</p> --> t": "t",
        "<form><p>name</form><table><tr><td>a<td>b<tr><td>c</table>": "a b\nc",
        "1 < 2 &eacute;&#233;&#x1F642;&nbsp;end": "1 < 2 éé🙂 end",
        "": "",
    }
    page = '<!DOCTYPE html><html><head><title>t</title></head><body class="has-sidebar"><nav><a>m</a></nav><article>{}</article><footer>f'
    rows = [(i, "http://a.b/", page.format(x), 1) for i, x in enumerate(inside)]
    rows += [(90, None, None, 1), (91, "u", "", 1), (92, "u", "plain\ntext", 1), (93, "u", "<article>" + "x &amp; " * 200_000, 1)]
    got = _texts(extract_text(_pages(spark, rows, ", text int")))
    want = dict(enumerate(inside.values()))
    assert got == want | {90: "", 91: "", 92: "plain text", 93: ("x & " * 200_000).strip()}
    assert extract_text(_pages(spark, rows, ", text int").limit(0)).count() == 0


def test_recurring_elements_of_a_host_go(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for i in range(60):
        host, body = ("a.com", "b.com")[i % 2], prose(rng, 30).replace("\n", " ")
        box = f"<div><p>Welcome to {host}</p><p>since 1999</p></div>"
        own = f"<div><p>{body}</p></div>"
        rows.append((i, f"http://{host}/{i}", f"<body>{box}{own}<p>{'rare' if i < 3 else i}</p></body>"))
        want[i] = f"{body}\n{'rare' if i < 3 else i}"
    rows += [(100 + i, "http://a.com/copy", rows[0][2]) for i in range(40)]  # copies of one page are no template
    want |= {100 + i: want[0] for i in range(40)}
    assert _texts(extract_text(_pages(spark, rows))) == want


def test_names_that_look_like_adverts(spark):
    kept = '<h2 id="related-work">Related work</h2><p class="share-price">Shares rose</p><h2 id="search">Search</h2><section id="notices"><p>On notices</p></section>'
    gone = '<div class="related-posts">r</div><div class="site-footer">f</div><ul class="shareButtons"><li>s</ul><div id="comments">c</div>'
    rows = [(1, "http://a.b/", f"<article>{kept}{gone}</article>"), (2, "http://a.b/", f"<body>{kept.replace('notices', 'x')}{gone}")]
    text = "Related work\nShares rose\nSearch\nOn notices"
    assert _texts(extract_text(_pages(spark, rows))) == {1: text, 2: text.replace("notices", "x")}


def test_recurring_boxes_within_articles_go_but_paragraphs_stay(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(40):
        body = prose(rng, 20).replace("\n", " ")
        box = f'<div class="xq7"><div><p>Try our plan {i % 2}</p></div></div>'
        rows.append((i, f"http://h.com/{i}", f"<article><p>{body}</p>{box}<p>To be continued.</p><div><p>{i}</p></div></article>"))
        want[i] = f"{body}\nTo be continued.\n{i}"
    assert _texts(extract_text(_pages(spark, rows))) == want


def test_broken_pages_take_time_by_their_length():
    import time

    from wellspring.llm.html_text import _Page

    n = 1 << 20
    pages = [
        "<a " * (n // 3), "<a '" * (n // 4) + ">", "<div>" * (n // 5) + "x", "<!x " * (n // 4), "<b>" * (n // 8) + "<p>" * (n // 8), "<" * n + ">",
        "<div>x" * (n // 12) + "</div>" * (n // 12), "</p>" * (n // 4), "<p class='" * (n // 10), "<script>" * (n // 8), "<li><i>" * (n // 7), '<a b="' * (n // 6) + "'>",
    ]
    for page in pages:
        began = time.process_time()
        _Page(page)
        assert time.process_time() - began < 30, page[:12]
