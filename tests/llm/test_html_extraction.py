import random
import time

import pytest

from martwright.llm.html_extraction import extract_main_text
from martwright.llm.wrappers import Node, extract_articles, match_trees
from martwright.runtime.literals import create_local_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_article_paragraphs(seed: int) -> list[str]:
    return prose(seed, 36 + 12 * (seed % 5)).split("\n")


def make_non_semantic_page(seed: int) -> str:
    """Build a synthetic page whose tags and class names don't distinguish content from boilerplate."""
    title, *lines = make_article_paragraphs(seed)
    comments = "".join(
        f"<div><div>user{n}</div><p>{prose(seed * 50 + n, 12)}</p></div>"
        for n in range(seed % 4)
    )
    return f"""<body><div><a href=/>Home</a> <a href=/{seed}>Section {seed}</a></div>
        {"<div class=zz>We use small files to remember you.</div>" * (seed % 2)}
        <div class=q1><h1>{title}</h1><div class=k7><p>{"<p>".join(lines)}<p>Thanks for reading!</p>
            <div class=r>Offer {seed % 2} ends soon</div><ul><li><a href=/n>{prose(seed + 900, 6)}</a></ul></div>
            <div>{comments}</div></div>
        <div><p>{prose(seed + 500, 10)}</p></div><div><p>{prose(0, 300, "bb")}</p></div></body>"""


def make_semantic_page(seed: int) -> str:
    title, *lines = make_article_paragraphs(seed)
    return f"""<html><head><title>{title}</title><script>x = "</p><p>no";</script></head><body><form>
        <header><h1>The site</h1></header><nav>Menu {seed}</nav><div class="page has-sidebar">
        <article><header><h1>{title}</h1></header><p><b>{"<br><p>".join(lines)}<div class="ad">Buy {seed}</div>
        <section id="comments"><article><p>{prose(seed + 70, 30)}</p></article></section></article>
        <aside>More</aside></div><footer>&copy; {seed}</footer></form>"""


def test_learns_template_from_non_semantic_pages():
    assert extract_articles([make_non_semantic_page(n) for n in range(12)]) == [
        "\n".join(make_article_paragraphs(n)) for n in range(12)
    ]


@pytest.mark.parametrize(
    ("paragraph", "layout"),
    [
        ("<div>{}</div>", "<div class=x><h1>{title}</h1>{first}{rest}</div>{comments}"),
        (
            "{}<br><br>",
            "<table><tr><td>{side}</td><td><h1>{title}</h1>{first}{rest}</td></tr></table>",
        ),
        (
            "<p>{}</p>",
            "<h1>{title}</h1><article>{first}<div class=b>{side}</div>{rest}{comments}</article>",
        ),
        (
            "<p>{}</p>",
            "<div class=c1><h1>{title}</h1>{first}{rest}</div><div class=c2><p>{side}</p></div>",
        ),
        (
            "<p>{}</p>",
            "<div id=post{seed}><h1>{title}</h1><section>{first}</section><section>{rest}</section></div>",
        ),
        (
            "<li>{}",
            "<h1>{title}</h1><div class=by>{seed}</div><div class=l>{first}</div><div><ul>{rest}</ul></div>",
        ),
    ],
    ids=[
        "div paragraphs",
        "table layout",
        "boxes inside",
        "numbered classes",
        "sections",
        "lead and byline",
    ],
)
def test_extracts_articles_from_alternative_layouts(paragraph, layout):
    pages, expected = [], []
    for seed in range(10):
        title, *lines = (
            f"{line} {line} {line}" for line in make_article_paragraphs(seed)
        )
        first, *rest = map(paragraph.format, lines)
        comments = "".join(
            f"<div class=u><b>user{n}</b><p>{prose(seed * 50 + n, 40)}</div>"
            for n in range(seed % 4)
        )
        parts = {
            "title": title,
            "first": first,
            "rest": "".join(rest),
            "side": prose(seed + 500, 10),
            "seed": seed,
        }
        pages.append(layout.format(**parts, comments=f"<div class=k>{comments}</div>"))
        expected.append("\n".join([title, *lines]))
    assert extract_articles(pages) == expected


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    versions = [
        make_semantic_page(1).replace(
            '<div class="ad">', f"<p>update {n}<div class=ad>"
        )
        for n in (1, 1, 2, 3, 4)
    ]
    assert extract_articles(versions) == [
        "\n".join([*make_article_paragraphs(1), f"update {n}"]) for n in (1, 1, 2, 3, 4)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (make_semantic_page(3), "\n".join(make_article_paragraphs(3))),
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t<i>c</i>d <!-- <p>no --></p><P title='x>y'>1 < 2",
            "a &lt; b é cd\n1 < 2",
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><article></article><div class=ad>buy</div>", ""),
        (
            "<p>shown</p></div><p hidden>not</p><style>p {}</style><script>never closed",
            "shown",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["marked", "references", "no markup", "no article", "invisible", "deep"],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_articles([markup]) == [text]


def test_pathological_and_very_long_pages_take_linear_time():
    start_time = time.process_time()
    fragments = [
        "<a ",
        "<a x='",
        "<!--",
        "<script ",
        "&#1",
        "<h2>a</h2><p>b",
        "<div>x</div>",
        "</b",
        "<td><tr>",
    ]
    extract_articles(
        [fragment * 20_000 for fragment in fragments * 2] + ["&#" + "1" * 9000]
    )
    assert time.process_time() - start_time < 15


def test_tree_matching_agrees_with_reference_implementation():
    rng = random.Random(0)

    def random_tree(depth: int) -> Node:
        return Node(
            (rng.choice("ab"), ""),
            [random_tree(depth - 1) for _ in range(rng.randint(0, 4) * bool(depth))],
            [],
        )

    def compute_reference_score(first: Node, second: Node) -> int:
        scores = [
            [0] * (len(second.children) + 1) for _ in range(len(first.children) + 1)
        ]
        for i, first_child in enumerate(first.children):
            for j, second_child in enumerate(second.children):
                match_score = scores[i][j] + (
                    compute_reference_score(first_child, second_child)
                    if first_child.label == second_child.label
                    else 0
                )
                scores[i + 1][j + 1] = max(
                    scores[i][j + 1], scores[i + 1][j], match_score
                )
        return 1 + scores[-1][-1]

    for first, second in ((random_tree(3), random_tree(3)) for _ in range(300)):
        assert match_trees(first, second)[0] == compute_reference_score(first, second)


def test_splits_large_host_and_handles_edge_case_rows(spark):
    rows = [
        (n, f"https://Big.example.org:80/{n}", make_non_semantic_page(n))
        for n in range(100)
    ]
    rows += [
        (100, None, make_semantic_page(100)),
        (None, "http://b.example.org", make_semantic_page(0)),
        rows[5],
    ]
    rows += [(101, "https://big.example.org/", None), (102, "not a url", "")]
    result_rows = extract_main_text(
        with_conflicting_columns(create_local_dataframe(spark, rows, PAGE_SCHEMA)),
        pages_per_wrapper=25,
    ).collect()
    expected = [
        (page_id, url, "\n".join(make_article_paragraphs(page_id or 0)) if html else "")
        for page_id, url, html in rows
    ]
    assert sorted((row[:3] for row in result_rows), key=str) == sorted(
        expected, key=str
    )
    assert all(row.n_chars == len(row.text) for row in result_rows)


@pytest.mark.parametrize("pages_per_wrapper", [6, 48])
def test_learns_rare_layout_from_all_pages_of_large_host(spark, pages_per_wrapper):
    pages = [
        make_semantic_page(n) if n % 101 else make_non_semantic_page(n)
        for n in range(2000)
    ]
    rows = [
        (n, f"https://big.example.org/{n}", markup) for n, markup in enumerate(pages)
    ]
    expected = {n: "\n".join(make_article_paragraphs(n)) for n in range(2000)}
    # Duplicates of a rare page are spread across many page groups but must still count as a single page.
    rows += [(n, f"https://big.example.org/{n}", pages[101]) for n in range(2000, 2100)]
    expected |= {n: expected[101] for n in range(2000, 2100)}
    result_rows = extract_main_text(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), pages_per_wrapper
    ).collect()
    assert len(result_rows) == len(rows)
    assert sum(row.text != expected[row.page_id] for row in result_rows) == 0


def test_empty_table(spark):
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGE_SCHEMA)).count() == 0
    )
