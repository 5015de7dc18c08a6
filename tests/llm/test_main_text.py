import html
import itertools
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from shelfscout.llm import queries
from shelfscout.llm.html_tree import TEXT, parse_pages
from shelfscout.llm.main_text import (
    Extractor,
    decode_tree,
    extract_main_text,
    fit_extractor,
)
from shelfscout.llm.page_layouts import generate_synthetic_page
from shelfscout.llm.rows import deterministic_sample
from shelfscout.sources.tables import small_table
from tests.llm.support import random_prose, with_conflicting_columns
from tests.support import by_key

LINKS = "<ul><li><a href='/a?x>1'>Home</a><li><a href=/b>News and weather</a><li><a href=/c>About</a></ul>"
# Hand-written page templates. The article is {body} or {title}{opening}{rest}; {noise} is boilerplate text.
LAYOUTS = [
    "<header><h1>Site</h1>{links}</header><main><article>{body}</article>"
    "<aside><p>{noise}</aside></main><footer>{noise}",
    "<div id=top class=navBar>{links}</div><div class=cookie-notice>{noise}</div>"
    "<div id=content>{body}</div><div class=footer>{noise}</div>",
    "<article>{body}<div class='ad slot'>{noise}</div>"
    "<section id=comments><article><p>{noise}<p>{noise}</article></section></article>",
    "<body class=has-sidebar><div class=post>{body}<form><label>{noise}</label><button>Go</button></form>"
    "</div><div class=sidebar>{noise}</div>",
    "<div class=content-sidebar-wrap><main>{body}<div hidden>{noise}</div></main>"
    "<div role=complementary><p>{noise}</div></div>",
    "<div>{links}</div><div>{body}</div><div>All rights reserved</div>",
    "<table><tr><td class=menu>{links}<td><div>{body}</div><tr><td class=footer>{noise}</table>",
    "<nav>{links}</nav><article class='post comments-open'>{body}</article><footer>{noise}</footer>",
    "<nav>{links}</nav><div class=layout-sidebar-left>{body}</div><footer>{noise}</footer>",
    "<form id=aspnetForm><input type=hidden name=state><div class=menu>{links}</div><div>{body}</div></form>",
    "<form action=/>{body}</form>",
    "<nav>{links}</nav><article>{title}{opening}<section id=discussion>{rest}</section></article>",
    "<article>{title}{opening}<section id=legal-history>{rest}</section></article><div class=legal>{noise}</div>",
    "<article>{title}{opening}<h2 id=social-impact>{rest_of_heading}<div class=social>{links}</div></article>",
    "<article>{title}<svg><title/></svg>{opening}<svg><title>Icon</svg>{rest}</article><aside>{noise}</aside>",
    "<header>{links}</header><main><header>{title}</header>{opening}{rest}</main><footer>{noise}</footer>",
    "<div id=page class='hfeed site'><header id=masthead role=banner>"
    "<h1 class=site-title><a href=/>Site</a></h1></header>"
    "<div id=primary class=content-area><article class='post-7 type-post hentry category-ads tag-cookies'>"
    "<header class=entry-header>{title}</header><div class=entry-content>{opening}{rest}"
    "<div class=sharedaddy-share>{links}</div></div><footer class=entry-meta>{links}</footer></article>"
    "<div id=comments class=comments-area><h2>Replies</h2><ol><li><p>{noise}<li><p>{noise}<p>{noise}</ol></div></div>"
    "<div id=secondary class=widget-area><p>{noise}</div></div>",
    "<div class=css-1x9f><div class=css-77ab>{links}</div><div class=css-q3>{body}</div>"
    "<div class=css-0z>{links}</div>",
    "<div class=kopf>{links}</div><div class=inhalt><article>{body}</article><div class=werbung>{noise}</div></div>",
    "<main><div class=breadcrumbs>{links}</div>{title}<div class=storyBody>{opening}<span class=advert>{noise}</span>"
    "{rest}</div><section class=related-posts>"
    "<article><h3><a href=/>More</a></h3><p>{noise}</article></section></main>",
    "<div class=cookieBanner><p>{noise}<button>OK</button></div>{body}<div id=footer>{noise}</div>",
    "<article>{body}</article><div class=comments>"
    + "<div class=comment><p>{noise}</div>" * 30
    + "</div>",
]


def page(seed: int, layout: str) -> tuple[str, str]:
    blocks = [
        " ".join(random_prose(seed * 10 + index, size)) + "."
        for index, size in enumerate([5, 40 + seed % 50, 2, 70, 4, 4, 30])
    ]
    title = f"<h1>{blocks[0]}</h1>"
    opening = f"<p>{blocks[1]}</p>"
    rest = "{}</h2><p><b>{}</b></p><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote>".format(
        *blocks[2:]
    )
    parts = {
        "title": title,
        "opening": opening,
        "rest": f"<h2>{rest}",
        "rest_of_heading": rest,
    }
    noise = " ".join(random_prose(1_000 + seed, 35)) + "."
    return layout.format(
        **parts, body=f"{title}{opening}<h2>{rest}", links=LINKS, noise=noise
    ), "\n".join(blocks)


def make_pages_df(spark, rows):
    return small_table(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "page_id int, html string, wanted string",
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a &amp; b&#233; &lt;p&gt;\n\t c<b>d</b> e<p>f<br>g",
            ["a & bé <p> cd e", "f", "g"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT ><!-- <p>y --><style>z{}</style>1 < 2",
            ["1 < 2"],
        ),
        (
            "<div>a<svg><text>b</text></svg><svg/>c<div style='display: none'><p>d</div></div></span></div>e<p",
            ["ac", "e"],
        ),
        ("<p>a<script>never closed", ["a"]),
        (
            "<script src='x'/><p>a<svg><title/></svg>b<svg><title>c</svg><p>d",
            ["ab", "d"],
        ),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "<li><b>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [text for text in parse_pages([source]).texts if text] == blocks


def test_parsing_time_is_linear_in_unclosed_tags():
    def time_parsing(count: int) -> float:
        start = time.process_time()
        parse_pages(["<ul>" + "<b>" * count + "<li>item</li>" * count])
        return time.process_time() - start

    assert time_parsing(80_000) < 30 * time_parsing(8_000)


def test_decode_tree_finds_lowest_cost_consistent_labelling():
    forest = parse_pages(["<div><p>a<p>b</div><div><div>c</div>d<p></div>"])
    rng = np.random.default_rng(3)

    def is_consistent(keep_mask: np.ndarray) -> bool:
        has_child = np.bincount(forest.parent[1:], keep_mask[1:], len(keep_mask)) > 0
        return np.all(
            (keep_mask[forest.parent] & (has_child | (forest.kind == TEXT)))[keep_mask]
        )

    all_masks = np.array(list(itertools.product([False, True], repeat=len(forest.end))))
    valid_masks = np.array(list(filter(is_consistent, all_masks)))
    for margins in rng.normal(size=(200, len(forest.end))):
        reachable = valid_masks[:, forest.parent] | (forest.depth == 0)
        costs = (reachable & (valid_masks != (margins > 0))) @ np.abs(margins)
        assert (
            decode_tree(forest, margins).tolist()
            == valid_masks[np.argmin(costs)].tolist()
        )


def test_generalizes_to_unseen_layouts(spark, model):
    pages = make_pages_df(
        spark, [page(seed, layout) for layout in LAYOUTS for seed in range(4)]
    )
    assert [
        row.page_id
        for row in extract_main_text(pages, model).collect()
        if row.text != row.wanted
    ] == []


def test_accuracy_on_held_out_synthetic_pages(model):
    pages, expected_texts = zip(
        *[
            generate_synthetic_page(random_prose(seed, 500), seed)
            for seed in range(400)
        ],
        strict=True,
    )

    def exact_match_rate(extractor: Extractor) -> float:
        return np.mean(
            np.array(extractor.main_texts(pa.array(pages))[0]) == expected_texts
        )

    assert exact_match_rate(model) >= 0.93
    assert exact_match_rate(Extractor({}, model.trees)) < 0.6


def test_learns_site_specific_class_names_from_labelled_pages(spark, model):
    layout = "<article>{title}<div class=kasten>{opening}</div><div class=anzeige><p>{noise}</div>{rest}</article>"
    pages = make_pages_df(spark, [page(seed, layout) for seed in range(60)])
    site_model = fit_extractor(
        pages.filter("page_id < 40"), truth_column="wanted", composed_pages=200
    )
    held_out_df = pages.filter("page_id >= 40")
    assert [
        extract_main_text(held_out_df, extractor).filter("text = wanted").count()
        for extractor in (model, site_model)
    ] == [0, 20]


@pytest.mark.parametrize("truth_column", [None, "wanted"])
def test_extracts_held_out_pages_with_mixed_layouts(spark, truth_column):
    pages = make_pages_df(
        spark, [page(seed, layout) for seed in range(12) for layout in LAYOUTS]
    )
    extractor = fit_extractor(pages.filter("page_id < 42"), truth_column=truth_column)
    assert [
        row.page_id
        for row in extract_main_text(pages.filter("page_id >= 42"), extractor).collect()
        if row.text != row.wanted
    ] == []


def test_handles_empty_duplicate_and_very_long_pages(spark, model):
    lines = [f"Line {number} of many." for number in range(30_000)]
    rows = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("<article><p>" + "<p>".join(lines), "\n".join(lines)),
    ] * 2
    extracted = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "text"), model
    ).collect()
    assert [row.text == row.wanted for row in extracted] == [True] * len(rows)


def test_trains_on_heavily_duplicated_pages(spark):
    pages = make_pages_df(
        spark, [page(seed, layout) for seed in range(2) for layout in LAYOUTS]
    )
    duplicated_df = pages.crossJoin(spark.range(3_000)).drop("id")
    extracted = extract_main_text(pages, fit_extractor(duplicated_df)).collect()
    assert [row.page_id for row in extracted if row.text != row.wanted] == []
    for max_rows in (1, 5, 300):
        sample = deterministic_sample(duplicated_df, "html", max_rows).collect()
        assert len(sample) == min(max_rows, len(extracted))
        assert sample == deterministic_sample(pages, "html", max_rows).collect()


def test_handles_empty_input(spark):
    pages = make_pages_df(spark, [])
    assert extract_main_text(pages, fit_extractor(pages)).collect() == []


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    result = by_key(queries.page_texts(spark, sample_dir), "page_id")
    for row in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in re.split("<p>|<h1>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert (result[row.page_id].text, result[row.page_id].n_chars) == (
            expected,
            len(expected),
        )
