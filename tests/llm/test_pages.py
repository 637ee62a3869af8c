"""Main texts of made-up web pages."""

import random

import numpy as np

from arrears.llm.markup import MAIN, blocks
from arrears.llm.pages import extract_text, repeated

COLUMNS = "page_id long, url string, html string"


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_markup_tells_text_from_the_rest():
    page = """<body class="has-sidebar"><div id=cookieNotice>We use cookies</div><header><h1>Site</h1></header><ul class=menu><li>a<li>b</ul>
        <article><header><h1>T &amp; x</h1><p>by me</p></header><p>One<br>two<ul><li>i<li class=c>ii</ul><form>f<input></form>
        <div class="share">s</div><section><p>deep\n  down</section></article><div class="comments"><article><p>bad</article></div>
        <aside>x</aside><script>var a="<p>q</p>"</script><footer>f"""
    assert [text for text, kind, _ in blocks(page) if kind == MAIN] == ["T & x", "One two", "i", "ii", "deep down"]
    assert blocks("") == [] == blocks("<script>x")


def test_repeats_across_pages_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for kinds in (2, 4, 30):
        tokens, page = rng.integers(0, kinds, 400).astype(np.uint64), np.sort(rng.integers(0, 6, 400))
        runs, want = {}, np.zeros(400, bool)
        for i in range(400 - 3):
            if page[i] == page[i + 3]:
                runs.setdefault(tuple(tokens[i:i + 4]), []).append(i)
        for places in runs.values():
            if len({page[i] for i in places}) > 1:
                for i in places:
                    want[i:i + 4] = True
        assert (repeated(tokens, page, 4) == want).all()


def test_host_design_is_found_without_telling_names(spark):
    rng = random.Random(3)
    menu, note, quote = words(rng, 12), words(rng, 15), words(rng, 14)
    rows, want = [], {}
    for i in range(60):
        text = [words(rng, 40) for _ in range(4)] + [quote] * (i % 9 == 0)
        rows.append((i, "http://h.example/x", f"<div class=q1><a>{menu}</a></div><div class=q2><p>{text[0]}<p>{note}"
                     + "".join(f"<p>{t}" for t in text[1:]) + f"</div><div class=q3>{menu} x</div>"))
        want[i] = "\n".join(text)
    rows += [(100 + i, "http://h.example/y", rows[0][2]) for i in range(50)]  # copies of one page are no evidence
    want |= {100 + i: want[0] for i in range(50)}
    pages = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS + ", texts string")
    got = extract_text(pages).collect()
    assert {r.page_id: r.text for r in got} == want and len(got) == 110
    assert all(r.n_chars == len(r.text) for r in got)


def test_odd_pages_have_a_defined_text(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "/x", ""), (3, "http://a.b", "<nav>only</nav>"), (4, "http://a.b", "plain &eacute;"),
                                   (4, "http://a.b", "plain &eacute;"), (None, "http://a.b", "<p>x" * 20000)], COLUMNS)
    got = sorted((r.page_id or 0, r.text) for r in extract_text(pages).collect())
    assert got == [(0, "\n".join("x" * 20000)), (1, ""), (2, ""), (3, ""), (4, "plain é"), (4, "plain é")]
    assert extract_text(pages.limit(0)).collect() == []
