import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sorted_rows, generate_text, table
from tests.llm.site_layouts import LAYOUTS, filled
from tillmart.llm.clues import find_article_element, extract_token_features
from tillmart.llm.extraction import find_best_region, extract_main_text, train_weights
from tillmart.llm.markup import parse_html
from tillmart.llm.queries import page_texts

TAGS = "<p </p> <script> <nav> <!-- <article> </article> <h1> </h1> <br> <ul> <a> <x-ad>".split()
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 6 + "</ul>"


def pages(spark, rows):
    return table(spark, rows, "page_id", "html", url=[None] * len(rows))


def extract_texts(spark, weights, *htmls):
    rows = extract_main_text(pages(spark, list(enumerate(htmls))), weights).collect()
    return [row.text for row in sorted(rows)]


def spaced(text):
    return " ".join(text.split())


def generate_site_page(seed, wrapper):
    """Return (html, article text) for a page whose teaser and replies have unrecognized classes."""
    title, first, second = (
        " ".join(generate_text(seed + n, n).split()) for n in (4, 30, 25)
    )
    html = (
        f"<body><div class=top>{MENU}</div><div class=teaser><p>{generate_text(-seed, 80)}</div>"
        f"<{wrapper} class=story><h1>{title}</h1><p>{first}<div class='ad-slot'>Buy now</div>"
        f"<p>{second}</{wrapper}><div class=talk><p>{generate_text(-seed - 99, 90)}</div>"
    )
    return html, f"{title} {first} {second}"


@pytest.fixture(scope="module")
def first_guesses(spark):
    return train_weights(pages(spark, []))


@given(st.lists(st.integers(-5, 5)))
def test_best_region_has_maximum_score(scores):
    start, end = find_best_region(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@given(st.lists(st.sampled_from([*"<>/=\"'!-& a", *TAGS])))
@settings(deadline=None, max_examples=500)
def test_parses_arbitrary_markup(parts):
    page = parse_html("".join(parts))
    assert all(token.tag or token.text for token in page.tokens)
    assert len(
        list(extract_token_features(page, find_article_element(page, ["article"])))
    ) == len(page.tokens)


def test_weights_trained_on_labelled_pages_generalize_to_unlabelled_pages(
    spark, first_guesses
):
    weights = train_weights(
        pages(spark, [(n, generate_site_page(n, "article")[0]) for n in range(40)])
    )
    htmls, expected = zip(
        *(generate_site_page(seed, "div") for seed in range(500, 520)), strict=True
    )
    assert extract_texts(spark, weights, *htmls) == list(expected)
    assert extract_texts(spark, first_guesses, *htmls) != list(expected)
    page = parse_html(htmls[0])
    for token, features in zip(
        page.tokens, extract_token_features(page, None), strict=True
    ):
        score = weights.score(*features, is_tag=bool(token.tag))
        assert score is None or (score < 0) == bool(token.tag)


@pytest.mark.parametrize("title", ["", "A title"])
def test_keeps_article_despite_misleading_class_names_and_drops_surrounding_text(
    spark, corpus_folder, first_guesses, title
):
    first, second, boilerplate = (
        spaced(generate_text(seed, 100)) for seed in (1, 2, 3)
    )
    body = f"{title and f'<h1>{title}</h1>'}<p>{first}</p><p>{second}</p>"
    sections = f"<section id=related-work><h2 id=market-share>{second}</h2></section>"
    layouts = [
        f'<article id="best-cookie-recipe">{body}</article>',
        f'<article class="post comments-allowed">{body}</article>',
        f'<div class="page fixed-header"><article>{body}</article></div>',
        f'<div class="ad-free"><article>{body}</article></div>',
        f"<div class=sidebar><form><article class=ad>{body}</article></form></div>",
        f"<article>{body.replace(f'<p>{second}</p>', sections)}</article>",
        f"<article>{body.replace('</p><p>', '</p><p class=market-share>')}</article>",
        f"<article>{body.replace('<p>', '<div class=sponsored><p>', 1)}</article>",
        f'<article>{body}</article><div class="replies"><p>{boilerplate}</p></div>',
        f'<article>{body}</article><div class="meinungen"><p>{boilerplate}</p></div>',
        f"<div class=cookieBanner>{boilerplate}</div><article>{body}</article>"
        f"<ol class=commentlist><li>{boilerplate}</ol><div class=siteFooter>{boilerplate}</div>",
    ]
    # The <article> tag is not needed when class and id names are informative enough.
    div_layouts = [layouts[i].replace("article", "div") for i in (1, 3, 5, 8, 10)]
    htmls = [
        f"<nav>{MENU}</nav>{layout}<footer>Imprint</footer>"
        for layout in layouts + div_layouts
    ]
    trained_weights = train_weights(
        spark.read.parquet(f"{corpus_folder}/pages.parquet")
    )
    for weights in (trained_weights, first_guesses):
        texts = extract_texts(spark, weights, *htmls)
        assert texts == [f"{title} {first} {second}".strip()] * len(htmls)


# Synthetic markup inserted between two article paragraphs, mapped to the text it should add.
IN_ARTICLE_CASES = {
    "<p>A <span class=cookie>cookie</span> jar</p>": "A cookie jar",
    "<p>A <span class=ad>Buy now</span> <b hidden>unseen</b> jar</p>": "A jar",
    "<pre><code>x = 1 <span class='token comment'>// why</span></code></pre>": "x = 1 // why",
    "<h2 id=cookies>Cookies</h2>": "Cookies",
    "<h2><span id=Navigation>Navigation</span></h2>": "Navigation",
    "<h2 class=section-header>Part two</h2>": "Part two",
    "<section id=cookies><h2>Cookies</h2><p>Bake them.</p></section>": "Cookies Bake them.",
    "<section id=cookies><h2>Your privacy</h2><p>Accept all</p></section>": "",
    "<section id=comments><h2>Comments</h2><p>First!</p></section>": "",
    "<section><header><h2>Part two</h2></header><p>More</p></section>": "Part two More",
    "<table><tr class=header><th>Share<tr><td class=share>5%<td hidden>0.05</table>": "Share 5%",
    "<table><tr><td class=sidebar>Elsewhere<td>Here</table>": "Here",
    "<p title='why display: none fails' data-id=ad>Shown</p>": "Shown",
    "<p STYLE='color: red; DISPLAY: none'>Unseen</p>": "",
    "<p><a href='/x?id=ad'>one</a> <a href=/p?role=menu>two</a></p>": "one two",
    "<script src=https://example.com/>var x = 1;</script>": "",
    "<p>A <a>link<svg><path d=''/><text>icon</text></svg></a>, then</p>": "A link, then",
    "<div class=comment-thread><p>First!</div><div class=newsletter-signup>Sign up</div>": "",
    "<div id=div-gpt-ad-123>Buy this</div><ins class=adsbygoogle>Buy that</ins>": "",
}


def test_class_and_id_names_are_interpreted_by_element_context(
    spark, corpus_folder, first_guesses
):
    first, last, boilerplate = (spaced(generate_text(seed, 60)) for seed in (1, 2, 3))
    expected = {
        f"<article><h1>Title</h1><p>{first}</p>{markup}<p>{last}</p></article>": spaced(
            f"Title {first} {text} {last}"
        )
        for markup, text in IN_ARTICLE_CASES.items()
    }
    expected[f"<div><h1>Title</h1><div><div><p>{first}</div></div></div>"] = (
        f"Title {first}"
    )
    expected[
        f"<div itemprop=articleBody><p>{first}</div><div><p>{boilerplate}</div>"
    ] = first
    trained_weights = train_weights(
        spark.read.parquet(f"{corpus_folder}/pages.parquet")
    )
    for weights in (trained_weights, first_guesses):
        assert (
            dict(zip(expected, extract_texts(spark, weights, *expected), strict=True))
            == expected
        )


def test_extracts_article_from_common_cms_layouts(spark, corpus_folder, first_guesses):
    # "paywall" marks a subscription offer on some sites and paid text on others, so it needs labels.
    names = [name for name in LAYOUTS if name != "paywall and tags"]
    htmls, articles = zip(*(filled(LAYOUTS[name]) for name in names), strict=True)
    trained_weights = train_weights(
        spark.read.parquet(f"{corpus_folder}/pages.parquet")
    )
    for weights in (trained_weights, first_guesses):
        results = zip(
            names, extract_texts(spark, weights, *htmls), articles, strict=True
        )
        assert [name for name, text, article in results if text != article] == []


def test_training_on_multiple_sites_does_not_degrade_any_site(spark):
    layouts = {
        name: layout for name, layout in LAYOUTS.items() if name != "paywall and tags"
    }
    train_htmls = [
        filled(layout, seed)[0] for layout in layouts.values() for seed in range(1, 4)
    ]
    weights = train_weights(pages(spark, list(enumerate(train_htmls))))
    htmls, articles = zip(*map(filled, layouts.values()), strict=True)
    results = zip(layouts, extract_texts(spark, weights, *htmls), articles, strict=True)
    assert [name for name, text, article in results if text != article] == []


@pytest.mark.parametrize("site", ["paywall and tags", "body in several chunks"])
def test_labels_resolve_ambiguous_class_name(spark, site):
    train_rows = [(seed, *filled(LAYOUTS[site], seed)) for seed in range(1, 9)]
    labels_df = table(spark, [row[::2] for row in train_rows], "page_id")
    html, article = filled(LAYOUTS[site])
    assert extract_texts(
        spark, train_weights(pages(spark, train_rows), labels=labels_df), html
    ) == [article]


def generate_boxed_page(seed, layout_index):
    """Return (html, article text) in one of five layouts. The "notice" div is article content."""
    title, first, note, last = (
        spaced(generate_text(seed + n, n)) for n in (4, 30, 12, 25)
    )
    story = f"<h1>{title}</h1><p>{first}<div class=notice>{note}</div><p>{last} <a>Home page</a></p>"
    filler_a = f"<p>{generate_text(-seed, 70)}</p>"
    filler_b = f"<p>{generate_text(-seed - 99, 90)}</p>"
    html = [
        f"<div class=teaser>{filler_a}</div><div class=story>{story}</div><div id=talk>{filler_b}</div>",
        f"<div class=wrap><div class=text>{story}</div><div class=talk-list>{filler_a}{filler_b}</div></div>",
        f"<table><td class=teaserBox>{filler_a}<td>{story}<div class=offers>{filler_b}</div></table>",
        f"<section id=Talk7>{filler_b}</section><section class=unseen>{story}</section>",
        f"<ul class='wide teaser'><li>{filler_a}</ul>{story.replace('<div', f'<div id=offers>{filler_b}</div><div')}",
    ][layout_index]
    return f"<nav>{MENU}</nav>{html}", f"{title} {first} {note} {last} Home page"


def test_class_names_learned_from_labels_generalize_to_unseen_layouts(
    spark, first_guesses
):
    train_rows = [(seed, *generate_boxed_page(seed, seed % 3)) for seed in range(60)]
    labels_df = table(
        spark, [(0, None), (None, "x"), *(row[::2] for row in train_rows)], "page_id"
    )
    weights = train_weights(pages(spark, train_rows), labels=labels_df)
    unseen_pages = [generate_boxed_page(seed, 3 + seed % 2) for seed in range(500, 520)]
    htmls, expected = zip(*unseen_pages, strict=True)
    assert extract_texts(spark, weights, *htmls) == list(expected)
    assert not set(extract_texts(spark, first_guesses, *htmls)) & set(expected)
    assert weights.log_odds(frozenset(["name=talk"])) < -4


def test_ignores_article_tags_in_teasers_and_comments(spark, first_guesses):
    text = spaced(generate_text(1, 60))
    story = f"<div><h1>A title</h1><p>{text}</div>"
    htmls = [
        f"{story}<section id=comments><article>{generate_text(2, 200)}</article></section>",
        f"<aside><article>{generate_text(3, 20)}</article></aside><main>{story}</main>",
    ]
    assert extract_texts(spark, first_guesses, *htmls) == [f"A title {text}"] * 2


def test_removes_boilerplate_decodes_entities_and_normalizes_whitespace(
    spark, first_guesses
):
    body = " ".join(generate_text(1, 30).split())
    html = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header>The daily paper</header><nav>{MENU}</nav>
        <div id="cookie-notice">{generate_text(2, 40)}</div>
        <ARTICLE><header><h1>Fish &amp; chips &#8364;5 &lt;b&gt;</h1></header>
        <p title="a > b">Un<b>broken</b>,\n\t one<br>two {body}<!-- <p>hidden</p> -->
        <script>document.write("</p>")</script><aside>{generate_text(3, 50)}</aside>
        <form><label>Your name</label><input></form><p hidden>Unseen</p>
        <ul><li>1 < 2<li>{body}</ul><p>End.</p>
        <section class="comments"><article><p>{generate_text(4, 200)}</article></section></ARTICLE>
        <footer>{generate_text(5, 30)}"""
    expected = f"Fish & chips €5 <b> Unbroken, one two {body} 1 < 2 {body} End."
    assert extract_texts(spark, first_guesses, html) == [expected]


@pytest.mark.parametrize(
    "wrapper", ["form", "div class='sidebar-left'", "div class=comments-open"]
)
def test_full_page_wrapper_is_not_treated_as_boilerplate(spark, first_guesses, wrapper):
    html = f"<{wrapper}><h1>A title</h1><p>The text.</p><div class=sidebar>{generate_text(1, 50)}</div>"
    assert extract_texts(spark, first_guesses, html) == ["A title The text."]


def test_handles_edge_case_pages(spark, first_guesses):
    long_text = " ".join(generate_text(1, 100_000).split())
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "<nav>Only a menu</nav><script>never closed", ""),
        (4, " bare  text ", "bare text"),
        (4, " bare  text ", "bare text"),
        (5, "<div>" * 20_000 + long_text + "</span>" * 20_000, long_text),
        (6, "<div>one</div><div></div><div>two</div>", "one"),
        (7, f"<p>a &#{'9' * 5000}; &#xD800; <a href='", "a � �"),
    ]
    pages_df = pages(spark, rows)
    actual = (
        extract_main_text(pages_df, train_weights(pages_df))
        .select("page_id", "text")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows((row[0], row[2]) for row in rows)
    assert extract_texts(spark, first_guesses) == []


def test_query_returns_article_text_for_each_page(spark, corpus_folder):
    htmls = dict(
        spark.read.parquet(f"{corpus_folder}/pages.parquet").drop("url").collect()
    )
    actual = page_texts(spark, corpus_folder).collect()
    assert len(actual) == len(htmls)
    for page in actual:
        article = re.search("<article>(.*)</article>", htmls[page.page_id], re.DOTALL)[
            1
        ]
        assert page.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert page.n_chars == len(page.text)
