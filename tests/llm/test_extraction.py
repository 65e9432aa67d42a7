"""Test article extraction on synthetic sites and the invariants of wrapper induction."""

import html
import re
from functools import reduce
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from postfeed.llm.extraction import extract_main_text, learn_wrappers
from postfeed.llm.page_tokens import read_page
from postfeed.llm.queries import page_articles
from postfeed.llm.wrappers import (
    Matcher,
    build_expression,
    from_text,
    generalize,
    to_text,
)
from tests.llm.support import assert_same_rows, edge_case_pages

# The article is {title} plus {body} ({lead} followed by {rest}). Other parts vary or are absent.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{blurb}</aside></article>
        <section id="comments">{comments}</section></main>
        <form><label>Search</label></form><footer>{legal}</footer>""",
    "named": """<div class="cookie-notice">{legal}</div><div class="has-sidebar"><div class="post">
        <h1>{title}</h1><div class="entry">{body}<div class="ad-slot">{blurb}</div></div></div>
        <div id="sidebar"><p>{blurb}</p></div></div><div class="comments">{comments}</div>""",
    "obscure": """<div class="x1">{menu}</div>{notice}<div class="x2"><h1>{title}</h1>{body}
        <div class="x5">{legal}</div></div><div class="x3">{comments}</div>
        <div class="x4"><p>{blurb}""",
    "wrapped": """<form><div class="page sidebar-left"><nav>{menu}</nav>
        <div><h1>{title}</h1>{body}</div><div class="sidebar">{blurb}</div></div></form>""",
    "bare": """<div>{menu}</div>{notice}<div><h1>{title}</h1>{body}</div><div><p>{blurb}</p></div>
        <div>{comments}</div><div>{legal}</div>""",
    "replies": """<div>{menu}</div><h1>{title}</h1><div class="b">{body}</div>
        <div class="c"><h3>Replies</h3>{replies}</div>""",
    "parts": """<div class="w"><h1>{title}</h1><div class="p">{lead}</div>
        <div class="ad">{blurb}</div><div class="p">{rest}</div></div><footer>{legal}</footer>""",
    "teasers": """<div class="b"><h1>{title}</h1>{lead}<div class="z">{teaser}</div>{rest}</div>""",
    "subtitle": """<div class="t"><h1>Site</h1></div><div class="u">{menu}</div><div class="v">
        <h2>{title}</h2><div class="w">{body}</div></div><div class="y">{comments}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{blurb}</table><p>{legal}""",
    "header": """<div class="post"><div class="entry-header"><h1>{title}</h1></div>
        <div class="entry-content">{body}</div></div><aside>{blurb}</aside>""",
    "main": """<header><h1>Site</h1></header><main><header><h1>{title}</h1></header>{body}""",
    "state": """<div class="post comments-open"><h1>{title}</h1>{body}</div>
        <div class="comments">{comments}</div>""",
    "layout": """<section class="layout-sidebar"><div><h1>{title}</h1>{body}</div>
        <aside>{blurb}</aside></section>""",
    "camel": """<div><h1>{title}</h1>{lead}<div class="inlineAd"><p>{blurb}</div>{rest}
        <div aria-label="Comments">{replies}</div></div>""",
    "captions": """<article><h1>{title}</h1>{lead}<div><span>Advertisement</span><p>{blurb}</div>
        {rest}<section><h3>3 Comments</h3>{replies}</section></article>""",
    "box": """<div class="a"><h1>{title}</h1>{body}<div class="b"><h3>Your say</h3>{replies}""",
    "second-rank": """<div class="h"><h1>Site</h1></div><div class="a"><h2>{title}</h2>{body}</div>
        <div class="c">{replies}{replies}</div>""",
    "notice": """<div class="a">{notice}<h1>{title}</h1>{body}</div><div class="f">{legal}</div>""",
    "untitled": """<div class="a"><p>{title}</p>{body}</div><div class="f">{legal}</div>""",
}


def generate_page(template: str, rng: Random) -> tuple[str, str]:
    def make_words(count: int) -> str:
        return " ".join("".join(rng.choices("abcdeé&<", k=5)) for _ in range(count))

    def make_elements(fmt: str, max_count: int, n_words: int) -> str:
        return "".join(
            fmt % html.escape(make_words(n_words))
            for _ in range(rng.randint(0, max_count))
        )

    formats = ["<p>%s</p>"] * 5 + [
        "<h2>%s</h2>",
        "<ul><li>%s</ul>",
        "<blockquote><p>%s</blockquote>",
    ]
    title = make_words(5)
    blocks = [make_words(rng.randint(15, 60)) for _ in range(rng.randint(1, 8))]
    html_blocks = [rng.choice(formats) % html.escape(block) for block in blocks]
    page = template.format(
        title=html.escape(title),
        body="\n".join(html_blocks),
        lead=html_blocks[0],
        rest="".join(html_blocks[1:]),
        teaser=f"Buy thing number {rng.randrange(4)}",
        replies=make_elements("<p>%s</p>", 12, 40),
        menu="<ul><li><a href=/>Home</a>"
        + make_elements("<li><a href=/x>%s</a>", 6, 2)
        + "</ul>",
        notice=make_elements("<div>%s</div>", 1, 12),
        comments=make_elements("<div><div>reader</div><p>%s</p></div>", 12, 40),
        blurb=html.escape(make_words(20)),
        legal="The same small print stands on every page of this site. " * 8,
    )
    return page, " ".join([title, *blocks])


def generate_site_pages(
    host: str, template: str, n_pages: int, seed: int = 0
) -> list[dict]:
    rng = Random(seed)
    generated = (generate_page(template, rng) for _ in range(n_pages))
    return [
        {"url": f"https://{host}/", "html": page, "wanted": text}
        for page, text in generated
    ]


def make_article_page(
    n: int, extra_html: str = "", extra_text: str = "", after: str = ""
) -> dict:
    """Build a synthetic page whose boilerplate can only be detected by comparing pages."""
    blocks = (
        f"Story {n}",
        f"It began on day {n}. " * 6 + "So it goes.",
        f"It ended on day {n + 1}.",
    )
    page = """<article><h1>{}</h1><p>{}</p><p>{}</p>{}
        <div class=z>The same small print.</div></article>{}""".format(
        *blocks, extra_html, after
    )
    return {
        "url": f"https://a/{n}",
        "html": page,
        "wanted": " ".join([*blocks, extra_text]).strip(),
    }


def make_nav_menu(names) -> str:
    return (
        "<nav>" + "".join(f"<div class=m{name}x>Go</div>" for name in names) + "</nav>"
    )


def find_extraction_mismatches(
    spark, rows: list[dict], learn_from: list[dict] | None = None, **options
) -> list:
    tables = map(pa.Table.from_pylist, (rows, learn_from or rows))
    pages_df, training_df = map(spark.createDataFrame, tables)
    extracted_df = extract_main_text(pages_df, learn_wrappers(training_df, **options))
    return (
        extracted_df.filter("text != wanted").select("url", "text", "wanted").collect()
    )


def induce_wrapper(*pages: str):
    return reduce(generalize, (build_expression(read_page(page)[0]) for page in pages))


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    assert_same_rows(page_articles(spark, corpus_dir), map(build_expected_row, pages))


def test_extracts_articles_with_and_without_semantic_markup(large_scale_spark):
    rows = [
        page
        for name, template in TEMPLATES.items()
        for page in generate_site_pages(name, template, 40)
    ]
    rows += generate_site_pages("two", TEMPLATES["obscure"], 30) + generate_site_pages(
        "two", TEMPLATES["table"], 15, seed=1
    )
    rows += generate_site_pages(
        "copies", TEMPLATES["semantic"], 1
    ) * 5 + generate_site_pages("single", TEMPLATES["named"], 1)
    no_article_page = generate_page(
        re.sub("{title}|{body}", "", TEMPLATES["obscure"]), Random(2)
    )
    rows.append({"url": "https://obscure/", "html": no_article_page[0], "wanted": ""})
    assert find_extraction_mismatches(large_scale_spark, rows) == []


def test_host_with_one_distinct_page_falls_back_to_markup_heuristics(spark):
    names = (
        "header",
        "main",
        "state",
        "layout",
        "camel",
        "captions",
        "notice",
        "untitled",
    )
    rows = [
        page
        for name in names
        for page in generate_site_pages(name, TEMPLATES[name], 1, seed=3)
    ]
    rows += generate_site_pages("copies", TEMPLATES["replies"], 1) * 5
    assert find_extraction_mismatches(spark, rows) == []


def test_keeps_all_sections_of_fixed_layout_article(spark):
    def make_recipe_page(n: int) -> dict:
        title = f"Cake {n}"
        ingredients = f"Take {n} eggs."
        steps = f"Stir {n} times. " * 9 + "Bake."
        page = f"""<article><h1>{title}</h1><div class=a><h2>Needs</h2><p>{ingredients}</div>
            <div class=b><h2>Steps</h2><p>{steps}</div></article>"""
        return {
            "url": "https://a/",
            "html": page,
            "wanted": f"{title} {ingredients} {steps}",
        }

    assert (
        find_extraction_mismatches(spark, [make_recipe_page(n) for n in range(10)])
        == []
    )


def test_extracts_unseen_pages_and_unseen_templates(spark):
    unseen_rows = generate_site_pages(
        "a", TEMPLATES["obscure"], 20, seed=1
    ) + generate_site_pages("a", TEMPLATES["semantic"], 3)
    assert (
        find_extraction_mismatches(
            spark,
            unseen_rows,
            learn_from=generate_site_pages("a", TEMPLATES["obscure"], 60),
        )
        == []
    )


def test_extracts_all_pages_when_wrapper_exceeds_size_limit(spark):
    assert (
        find_extraction_mismatches(
            spark,
            generate_site_pages("a", TEMPLATES["semantic"], 10),
            max_wrapper_chars=100,
        )
        == []
    )


def test_oversized_page_does_not_break_alignment_for_its_host(spark):
    rows = [make_article_page(n) for n in range(10)]
    oversized = make_article_page(10, after=make_nav_menu(range(2500)))
    assert len(to_text(induce_wrapper(oversized["html"]))) > 100_000
    assert find_extraction_mismatches(spark, [*rows, oversized]) == []


def test_learns_multiple_wrappers_per_host_when_size_limit_is_reached(
    large_scale_spark,
):
    rows = [make_article_page(n, after=make_nav_menu([n])) for n in range(100)]
    pages_df = large_scale_spark.createDataFrame(pa.Table.from_pylist(rows))
    model = learn_wrappers(pages_df, max_wrapper_chars=2500)
    sizes = [len(row.wrapper) for row in model.wrappers.collect()]
    assert len(sizes) > 1 and max(sizes) <= 2500 and model.shapes.count() == len(rows)
    assert extract_main_text(pages_df, model).filter("text != wanted").collect() == []


def test_removes_sign_off_and_keeps_preceding_paragraphs(spark):
    rows = [make_article_page(n, "<p>Thanks for reading.</p>") for n in range(12)]
    rows.append(
        {
            "url": "https://a/",
            "html": "<article><h1>Soon</h1></article>",
            "wanted": "Soon",
        }
    )
    assert find_extraction_mismatches(spark, rows) == []


def test_keeps_repeated_cells_and_revised_articles_but_removes_rotating_teasers(spark):
    rows, rng = [], Random(0)
    for n in range(30):
        table_rows = [
            (f"Item {n}-{k}", rng.choice(("yes", "no"))) for k in range(2 + n % 3)
        ]
        table_rows.append(("Total", str(n % 2)))
        table = "".join(
            "<tr><td class=a>%s<td class=b>%s</tr>" % cells for cells in table_rows
        )
        teasers = "".join(
            f"<div class=t>Buy {rng.randrange(6)}</div>" for _ in range(3)
        )
        rows += [
            make_article_page(
                n, f"<table>{table}</table>", " ".join(map(" ".join, table_rows))
            ),
            make_article_page(max(n, 25), f"<p>Update {n}.</p>", f"Update {n}.")
            | {"url": "https://revised/"},
            make_article_page(n, teasers) | {"url": "https://teasers/"},
        ]
    assert find_extraction_mismatches(spark, rows) == []


def test_edge_case_pages(spark, odd_corpus_dir):
    expected = [
        (p["page_id"], p["url"], p["wanted"], len(p["wanted"]))
        for p in edge_case_pages()
    ]
    assert_same_rows(page_articles(spark, odd_corpus_dir), expected)


def test_mismatches_become_optional_and_repeated_groups():
    page_a = "<div class=top>a</div><div class=item>b</div><div class=end>c</div>"
    page_b = "<div class=item>d</div><div class=item>e</div><div class=end>f</div>"
    expected = "<page>(<div.top>#text</>)?(<div.item>#text</>)+<div.end>#text</></>"
    assert str(induce_wrapper(page_a, page_b)) == expected
    matcher = Matcher(induce_wrapper(page_a, page_b))
    assert matcher.slots_of(read_page("<div class=item>g</div>" + page_b)[0]) == [
        1,
        1,
        1,
        2,
    ]
    assert matcher.slots_of(read_page("<div class=top>a</div>")[0]) is None


TOKENS = (
    "x <div> <div> </div> </div> <p> </p> <ul> <li> </ul> <h2> <td> <nav> <div/class=a>"
)
PAGES = st.lists(st.sampled_from(TOKENS.split()), max_size=40).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(PAGES, min_size=2, max_size=8))
def test_wrapper_matches_all_training_pages(pages):
    wrapper = generalize(induce_wrapper(*pages[::2]), induce_wrapper(*pages[1::2]))
    assert from_text(to_text(wrapper)) == wrapper
    for shape, blocks in map(read_page, pages):
        assert len(Matcher(wrapper).slots_of(shape)) == len(blocks)
