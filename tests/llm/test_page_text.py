"""Which texts are read from web pages, on small made-up pages."""

import pytest

from learnlens.llm import html_text


def test_wrapper_decides_on_hosts_with_articles(spark, scratch):
    fixed = "<p>All rights reserved</p>"
    rows = [(i, f"http://c.org/{i}", f"<body><div>Lead {i}</div><article><p>Story {i}</p></article>{fixed}")
            for i in range(3)]
    rows += [(3, "http://c.org/3", f"<body><div>Lead 3</div>{fixed}")]
    # Copies of one page do not make its text fixed.
    rows += [(i, "http://d.org/", "<body><article><p>Same</p></article>") for i in range(4, 8)]
    got = {r.page_id: r.text for r in html_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/h").collect()}
    assert got == {i: f"Lead {i}\nStory {i}" for i in range(3)} | {3: "Lead 3"} | dict.fromkeys(range(4, 8), "Same")


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article class='post comments-open'><p>Story</p></article>{}",
    "<body><form id=all><div><p>Story</p></div>{}</form>",
    "<body><div class='page has-sidebar'><article><p>Story</p></article>{}</div>",
    "<body><article><div class='entry share-on'><p>Story</p></div></article>{}"])
def test_furniture_words_around_an_article_do_not_drop_it(spark, scratch, page):
    rows = [(1, "http://e.org/1", page.format("<nav>Menu</nav><div class='ad'>!</div>"))]
    got = html_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/h").collect()
    assert [r.text for r in got] == ["Story"]


def texts_of(spark, path, pages):
    rows = [(i, f"http://f.org/{i}", p) for i, p in enumerate(pages)]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    return [r.text for r in got.orderBy("page_id").collect()]


def test_articles_keep_headings_that_all_pages_share(spark, scratch):
    page = "<article><header class=entry-header><h1>Soup {0}</h1></header><h2>Ingredients</h2><p>Salt {0}</p></article>"
    got = texts_of(spark, scratch + "/h", [f"<header>Site</header>{page.format(i)}<p>About us</p>" for i in range(4)])
    assert got == [f"Soup {i}\nIngredients\nSalt {i}" for i in range(4)]


def test_stray_quotes_and_deep_nesting(spark, scratch):
    deep = "<div>" * 5000 + "Deep" + "<nav>Menu</nav>" + "</div>" * 5000
    deeper = "".join(f"<div class={'abc'[i % 3]}>" for i in range(5000)) + "Text"
    pages = ['<p class="a"">Hello<p title="a > b">World', deep, deep, deeper, "<p " + "a='1' " * 5000]
    assert texts_of(spark, scratch + "/h", pages)[:4] == ["Hello\nWorld", "Deep", "Deep", "Text"]


def test_empty_table_and_repeated_rows(spark, scratch):
    pages = spark.createDataFrame([(1, None, "<p>Same")] * 2, "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_pages(pages, scratch + "/r").collect()] == ["Same", "Same"]
    assert html_text.extract_pages(pages.where("false"), scratch + "/e").count() == 0
