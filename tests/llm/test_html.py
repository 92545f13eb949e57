import time

import pytest

from kontor.llm.html import extracted, main_text

# Made-up prose and pages.
PROSE = ["The mill, long idle, was sold in spring, and the new owners, two sisters, kept its name.",
         "They ground rye, oats and barley, at first for the village, later for the whole valley.",
         "In the third year, after a flood, the wheel was rebuilt from oak, larger than before."]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in PROSE)
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}, more, and more</a></li>'
                         for i in range(30)) + "</ul>"
TEXT = "\n".join(PROSE)


@pytest.mark.parametrize("html, text", [
    (f"<nav>{LINKS}</nav><article><h1>The mill</h1>{PARAGRAPHS}</article><footer>x</footer>",
     "The mill\n" + TEXT),
    # No article element: the container is found by its prose.
    (f"<body><div>{LINKS}</div><div><div>{PARAGRAPHS}</div></div><div>Terms</div></body>", TEXT),
    # Reader comments, forms and adverts inside the article.
    (f"""<main><p>{PROSE[0]}</p><div class="ad-box ad">Buy, buy, buy</div><p>{PROSE[1]}</p>
     <form>Your name, please: <input></form><p>{PROSE[2]}</p>
     <section id=comments><article class=comment><p>{PROSE[0] * 9}</p></article></section></main>""",
     TEXT),
    # Two sections of one article, and a heading beside them.
    (f"<article><h2>A</h2><div><p>{PROSE[0]}</p></div><div><p>{PROSE[1]}</p><p>{PROSE[2]}</p></div>"
     "</article>", "A\n" + TEXT),
    # Elements that nobody closed, a cut end, and markup inside a script.
    (f"<script>var t='</p><article>';</script><p><b>{PROSE[0]}<br><p>{PROSE[1]}<p>{PROSE[2]}<foo",
     TEXT),
    ("<p>Fish &amp; chips&nbsp;&#233;\n\n  <i>w</i>ord &copy</p>", "Fish & chips é word ©"),
    ("<p>a < b<!-- <p>no</p> --></p><p hidden>no</p><style>p{}</style>", "a < b"),
    ("plain, without any markup", "plain, without any markup"),
    ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("</p></div><>", "<>")])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<div>", "<a href='x' ", "<p>word, ", "<b><i>", "&amp;<", "'<a \"",
                                   "<!--", "<script>", "</div>"])
def test_time_grows_with_the_length_of_a_broken_page(piece):
    start = time.monotonic()
    main_text(piece * 100_000)
    assert time.monotonic() - start < 20


def test_every_page_has_a_row(spark):
    rows = [(1, "u", PARAGRAPHS, "x"), (1, "u", PARAGRAPHS, "x"), (None, None, None, None),
            (2, "v", "<p>é</p>" * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {(r.page_id, r.n_chars, r.text[:3]) for r in extracted(pages).collect()}
    assert found == {(1, len(TEXT), "The"), (None, 0, ""), (2, 99_999, "é\né")}
    assert extracted(pages).count() == 4 and extracted(pages.limit(0)).count() == 0
