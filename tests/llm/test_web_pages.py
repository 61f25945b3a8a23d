"""Tests for main text extraction and URL filtering. All pages and URLs are synthetic."""

import html
import re
from itertools import product
from random import Random

import pytest

from claimgraph.llm import queries
from claimgraph.llm.main_text import extract_main_text, main_text, find_content_range
from claimgraph.llm.url_filter import apply_url_rules
from claimgraph.plans.sql import load_sql
from tests.llm.support import ascii_lower, generate_text
from tests.support.tables import assert_matches_sql, bag, create_df, read_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
MENU = "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(30))
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TOLD = f"Title\n{FIRST}\n{SECOND}"
GAP = "<div></div>" * 4
PAGES = {
    "layout by plain boxes only": (
        f"<div><div><ul>{MENU}</ul></div></div><div><div>We use biscuits.</div></div>"
        f"<div><div><h1>Title</h1><p>{FIRST}</p><p>Yes.</p><div>{SECOND}</div><p>End.</p>"
        "</div></div><div><div>All rights reserved.</div></div>",
        f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd.",
    ),
    "furniture in and around an article": (
        f"<header>{SECOND}</header><div>Breaking news</div><article><header><h1>Title</h1></header>"
        f"<p>{FIRST}<div class='ad-slot'><div>Buy</div> now</div><p>End.<form>Mail <input></form>"
        f"<section id=comments><article><p>{SECOND}</article></section></article>"
        f"<aside>{SECOND}</aside><footer>{SECOND}",
        f"Title\n{FIRST}\nEnd.",
    ),
    "references, spacing and scripts": (
        "<title>T</title><body class='has-sidebar'><p>a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;1 < 2"
        "<script>x='</p>'</script><!-- <p>no</p> --><span hidden>no</span><br>next",
        "a &lt; bc é 1 < 2\nnext",
    ),
    "wrapper that names a sidebar": (
        f"<div>A short tagline</div>{GAP}<div class=content-sidebar-wrap>{STORY}"
        f"<div class=sidebar>{generate_text(3, 200)}</div></div>",
        TOLD,
    ),
    "article that names its comments": (
        f"<article class='post comments-open'>{STORY}",
        TOLD,
    ),
    "whole body in a form": (f"<form><nav>{MENU}</nav>{STORY}<input></form>", TOLD),
    "unclosed anchor": (f"<a name=top>{STORY}", TOLD),
    "unclosed link": (f"<div><a href=/>{STORY}</div>", TOLD),
    "section with an ambiguous name": (
        f"<article>{STORY}<section id=social-history><p>Then.</section>"
        "<div class=social-share>Share this</div></article>",
        f"{TOLD}\nThen.",
    ),
    "link list in the main element": (
        f"<main><p>{FIRST}<ul>{MENU}</ul><p><a href=/>One link</a><p>{SECOND}</main>",
        f"{FIRST}\nOne link\n{SECOND}",
    ),
    "thread in the main element": (
        f"<main>{STORY}<div id=disqus_thread><p>{generate_text(3, 900)}</div></main>",
        TOLD,
    ),
    "unnamed comment after an article": (
        f"<main><h1>Title</h1><article><p>{FIRST}<p>{SECOND}</article><div>{generate_text(3, 70)}</div>",
        TOLD,
    ),
    "notice and comment behind long gaps": (
        f"<div>{STORY}</div>{GAP}<div>We use biscuits.</div>{GAP}<div>{generate_text(3, 70)}</div>",
        TOLD,
    ),
    "each paragraph in nested boxes": (
        "".join(
            f"<div><div><div>{line}</div></div></div>"
            for line in f"{TOLD}\nEnd.".split("\n")
        ),
        f"{TOLD}\nEnd.",
    ),
    "advert between two boxes": (
        f"<div>{STORY}</div><div class=ad><div>Buy</div></div><div>{STORY}</div>",
        f"{TOLD}\n{TOLD}",
    ),
    "advert within a line": ("<p>one <span class=ad>Buy</span> line", "one line"),
    "equal surges far apart": (f"<p>{FIRST}</p>{GAP}<p>{FIRST[::-1]}</p>", FIRST),
    "empty article": (f"<div class=ad>{FIRST}</div><article></article>", ""),
    "only furniture": (f"<nav>{MENU}</nav><footer>{FIRST}</footer>", ""),
    "no markup": (" just  text ", "just text"),
    "broken markup": ("</div><![what]><p>kept</i></p></p><a href='", "kept"),
    "unclosed advert": ("<p class=ad><b>Buy<p>kept", "kept"),
    "deep nesting": ("<div>" * 20_000 + FIRST, FIRST),
    "very long": (f"<p>{FIRST}</p>" * 5000, "\n".join([FIRST] * 5000)),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    assert main_text(3, 160, PAGES[name][0]) == PAGES[name][1]


def test_content_range_spans_first_to_last_dense_region():
    assert find_content_range([9, 0, 0, 5, 90, 3, 0, 0, 70, 40, 0, 0, 9], 2, 80) == (
        3,
        10,
    )
    assert find_content_range([0, 0], 2, 80) == find_content_range([], 2, 80) == (0, 0)


def reference_line_block_extraction(lines):
    """Label blocks as empty (_), low (l), dense (S) or highest (H), then select text by regex."""
    block_sizes = [len("".join(lines[i : i + 3])) for i in range(len(lines))]
    labels = [
        "S" if n >= min(160, max(block_sizes)) else "l" if n else "_"
        for n in block_sizes
    ]
    labels[block_sizes.index(max(block_sizes))] = "H"
    [region] = (
        m for m in re.finditer(r"[^_]+(_{1,3}[^_]+)*", "".join(labels)) if "H" in m[0]
    )
    content_match = re.compile(r"l*[SH](.*[SH])?l*").search(
        "".join(labels), *region.span()
    )
    return "\n".join(filter(None, lines[slice(*content_match.span())]))


def test_pages_without_semantic_markup_match_line_block_reference():
    rng = Random(1)
    for _ in range(500):
        page, lines = "", []
        for _ in range(rng.randrange(1, 12)):
            n_divs = rng.choice([0, 0, 1, 2, 2, 3, 5]) * bool(lines)
            text = generate_text(rng.randrange(9999), rng.choice([2, 5, 20, 60]))
            page += "<div></div>" * n_divs + f"<p>{text}</p>"
            lines += [""] * 2 * n_divs + [text]
        assert main_text(3, 160, page) == reference_line_block_extraction(lines), page


def article(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    lines = (
        " ".join(html.unescape(block.replace("<b>", "")).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))


def test_text_density_finds_most_articles_without_semantic_markup(sample):
    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)

    pages = [page["html"] for page in read_rows(sample, "pages")]
    n_correct = sum(
        main_text(3, 160, strip_semantic_markup(page)) == article(page)
        for page in pages
    )
    assert n_correct >= 0.95 * len(pages)


def test_page_texts_match_article_content(spark, sample):
    texts = [
        (p["page_id"], p["url"], article(p["html"])) for p in read_rows(sample, "pages")
    ]
    assert bag(queries.page_texts(spark, sample)) == bag(
        (*row, len(row[2])) for row in texts
    )


def test_extraction_preserves_null_empty_and_duplicate_rows(spark):
    schema = "row int, html string, text string"
    rows = [(None, None, ""), (1, "", ""), (2, "<p>x", "x"), (2, "<p>x", "x")]
    pages_df = create_df(spark, schema, [(*row[:2], "old") for row in rows])
    assert bag(extract_main_text(pages_df)) == bag(rows)
    assert extract_main_text(create_df(spark, schema, [])).collect() == []


RULE_SCHEMA = "host string, path string, verdict string"
URL_SCHEMA = "url string, row string, host string"


def reference_url_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_url_verdicts_match_sql_and_reference(spark, sample):
    assert_matches_sql(
        queries.url_verdicts(spark, sample), load_sql("url_verdicts"), sample
    )
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    pages = read_rows(sample, "pages")
    expected = bag(
        (page["page_id"], *reference_url_verdict(page["url"], rules)) for page in pages
    )
    assert bag(queries.url_verdicts(spark, sample)) == expected


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_url_rules_handle_hash_prefix_collisions_and_edge_case_urls(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rules = [
        ("net", "/", "block"),
        ("a.net", "/en", "allow"),
        ("net", "/en/x", "block"),
    ]
    rules += [("b.org", "", "allow"), ("b.org", "", "block")]
    rules += [(f"h{n}.com", "/", "block") for n in range(1000)]
    hosts = [
        "net",
        "A.NET",
        "x.y.z.a.net",
        "ba.net",
        "a.net:80",
        "É.b.org",
        "h7.com",
        "c.com",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/english?q=/",
        "/EN",
        "/en/x#y",
        "?/en",
        "/\n://b.org/" + "p/" * 9000,
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, None, "", "a.net/en", urls[10]]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    pages_df = create_df(spark, URL_SCHEMA, [(url, "kept", "old") for url in urls])
    verdicts_df = apply_url_rules(
        pages_df, create_df(spark, RULE_SCHEMA, rules + invalid_rules), prefix_bytes=1
    )
    assert bag(verdicts_df) == bag(
        (url, "kept", *reference_url_verdict(url, rules)) for url in urls
    )


def test_url_rules_handle_empty_inputs(spark):
    pages_df = create_df(spark, "url string", [("x://a/b",)])
    rules_df = create_df(spark, RULE_SCHEMA, [])
    assert bag(apply_url_rules(pages_df, rules_df, "block")) == bag(
        [("x://a/b", "a", "/b", None, "block")]
    )
    assert apply_url_rules(create_df(spark, URL_SCHEMA, []), rules_df).collect() == []
