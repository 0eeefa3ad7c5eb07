import random

import pytest

from holdfast.llm.html_text import page_text, visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>t</title><p>One <b>two</b>\n three<p>four", "One two three\n\nfour"),
        ("<head><style>a{}</style><script>if (a<b) '</p>'</script></head><div>a</div><div>b</div>", "a\nb"),
        ("a<span hidden>b</span><span style='color:red; display: none'>c</span><!-- d -->e", "ae"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>end", "- a\n- b\n\n  - c\n- d\n\nend"),
        ("<ol start=9><li>x</li><li>y<br>z</li></ol>", "9. x\n10. y\n    z"),
        ("<table><tr><th>name<th>n<tr><td>longer name<td>1<tr><td colspan=2>wide cell here<td>z</table>", "name         n\nlonger name  1\nwide cell here  z"),
        ("<table><td>a<table><tr><td>in</table><td>b</table>after", "a   b\n\nin\n\nafter"),
        ("x &amp; y&nbsp;&lt;z&gt; 1 < 2", "x & y\xa0<z> 1 < 2"),
        ("<pre>  a\n   b</pre>", "  a\n   b"),
        ("<p>a<div>b</div></p>c", "a\n\nb\nc"),
        ("<a href='x>y'>link</a><img src=a><p", "link"),
        ("<p title=it's>One</p><p>don't stop</p>", "One\n\ndon't stop"),
        ("""<a href="x"">One</a> says "two" <b 'c>three</b> isn't""", 'One says "two" three isn\'t'),
        ("""<i title = 'a>b' hidden>no</i><i title="a>b"hidden>no</i><i title=">yes</i>""", "yes"),
        ("", ""),
        ("<script>never closed", ""),
    ],
)
def test_layout(page, text):
    assert "\n".join(line.rstrip() for line in page_text(page).split("\n")) == text


def test_no_visible_word_is_lost_in_broken_markup():
    rng = random.Random(4)
    tags = "p div b ul ol li table tr td th tbody h1 pre br dl dt dd span a section".split()
    for _ in range(300):
        parts, words = [], []  # made-up markup with unmatched tags
        for k in range(rng.randrange(60)):
            parts.append(f"<{rng.choice(['', '/'])}{rng.choice(tags)}{rng.choice(['', ' class=x'])}>w{k} ")
            words.append(f"w{k}")
        assert sorted(w for w in page_text("".join(parts)).split() if w[0] == "w") == sorted(words)


def test_deep_nesting_and_odd_rows(spark):
    deep = "<div>" * 20_000 + "core" + "</div>" * 20_000
    rows = [(1, deep), (2, None), (3, "<p>a"), (3, "<p>a")]
    pages = spark.createDataFrame(rows, "page_id long, text string")
    assert sorted((r[0], r[1] or "-") for r in pages.select("page_id", visible_text(pages.text)).collect()) == [(1, "core"), (2, "-"), (3, "a"), (3, "a")]


def test_long_cells_stand_alone():
    article = "An article in a layout table. " * 3000
    rows = "".join(f"<tr><td>{k}<td>b" for k in range(400))
    page = f"<table><tr><td>menu<td>{article}<td>ad{rows}<tr><td colspan=999>wide<td>end</table>"
    text = page_text(page)
    assert len(text) < len(page) * 1.2
    assert text.startswith("menu\nAn article") and "\nad\n" in text and "\n7     b\n" in text
