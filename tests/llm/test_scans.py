"""Tests for license scanning and main-text extraction, using synthetic files and HTML pages."""

from __future__ import annotations

import random
import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    collect_rows,
)
from tillroll.llm.html_extraction import BlockClassifier, build_training_blocks
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate
from tillroll.llm.licenses import scan_licenses


def find_license_matches(
    spark, texts: list[str | None], **options
) -> list[list[tuple]]:
    rows = sorted(
        collect_rows(
            scan_licenses(create_documents_df(spark, enumerate(texts)), **options)
        ),
        key=lambda row: row[0],
    )
    return [
        [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in matches
        ]
        for text, (*_, matches) in zip(texts, rows, strict=True)
    ]


def test_detects_each_license_template_in_code_comment(spark):
    rng = random.Random(1)
    comments = [
        "\n# ".join(textwrap.wrap(template.text, 50, break_long_words=False))
        for template in TEMPLATES
    ]
    matches = find_license_matches(
        spark,
        [
            f"{generate_random_text(rng, 30)}\n# {comment}\n{generate_random_text(rng, 30)}"
            for comment in comments
        ],
    )
    assert matches == [
        [(template.license, 1.0, text.rstrip("./"))]
        for template, text in zip(TEMPLATES, comments)
    ]


def test_edited_license_has_lower_coverage_and_fragment_does_not_match(spark):
    text = " ".join(
        max(
            (template.text for template in TEMPLATES if template.license == "MIT"),
            key=len,
        ).split()
    )
    ((name, coverage, matched_text),), fragment_matches = find_license_matches(
        spark, [apply_random_edits(random.Random(2), text, 15), text[:400]]
    )
    assert (
        name == "MIT"
        and 0.88 < coverage < 1
        and len(matched_text) > 0.9 * len(text)
        and not fragment_matches
    )


def test_near_misses_and_edge_case_texts_do_not_match(spark):
    near_misses = [
        "Released under the Moon License.",
        "Licensed under the Apache License, Version 1.1",
        "All rights",
    ]
    assert not any(
        find_license_matches(
            spark,
            [
                *near_misses,
                "reserved",
                *EDGE_CASE_TEXTS,
                generate_random_text(random.Random(3), 20_000),
            ],
        )
    )


def test_unrelated_word_does_not_extend_notice_match(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    assert find_license_matches(spark, [f"So it is.\n{notice}."]) == [
        [("Apache-2.0", 1.0, notice)]
    ]


def test_lists_all_notices_and_assigns_license_of_longest_match(spark):
    text = "All rights reserved. All rights reserved. Licensed under CC BY-NC-SA 4.0."
    licenses_df = scan_licenses(
        create_documents_df(spark, [(None, text), (None, text), (1, None)])
    )
    names = ["All-Rights-Reserved", "All-Rights-Reserved", "CC-BY-NC-SA-4.0"]
    expected = [*[(None, names[-1], 1.0, names)] * 2, (1, None, 0.0, [])]
    assert_rows_equal(
        licenses_df.select("doc_id", "license", "coverage", "matches.license"), expected
    )


def test_supports_custom_license_templates(spark):
    custom_templates = [LicenseTemplate("House", "for use in this house only")]
    assert find_license_matches(
        spark, ["For use in this house."], templates=custom_templates
    ) == [[("House", 5 / 6, "For use in this house")]]


@pytest.fixture(scope="module")
def classifier(spark) -> BlockClassifier:
    return BlockClassifier.fit(build_training_blocks(spark))


# Layouts absent from the classifier's training data. {article} is the main text; each {other} is boilerplate.
LAYOUTS = {
    "semantic": "<header><p>{other}</p></header>{menu}<main><article>{article}<aside>{other}</aside></article>"
    "<div class='userComments'><p>{other}</p></div></main><form><p>{other}</p></form><footer>{other}</footer>",
    "classes": "<div class='page has-sidebar'><div id='top-nav'>{menu}</div><div class='entry-content'>{article}"
    "<span class='ad-slot'>{other}</span></div><div id='sidebar'><p>{other}</p></div>"
    "<p class='copyright'>{other}</div>",
    "roles": "<form><div role='banner'>{other}</div><div role='main'>{article}<p hidden>{other}</p></div>"
    "<div role='contentinfo'>{other}</div></form>",
    "nameless": "<div class='x1'>{menu}</div><div class='x2'>{other}</div><div class='x3'>{article}</div>"
    "<div class='x4'><h4>More</h4><div><p>{other}</p></div></div>",
    "bare": "{menu}<div>{article}</div>{menu}<script>var p = '<p>{other}</p>';</script>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(classifier, layout):
    rng, n_exact_matches = random.Random(4), 0
    for _ in range(100):
        title, *paragraphs = [
            generate_random_text(rng, 6),
            *(
                generate_random_text(rng, rng.randint(2, 90))
                for _ in range(rng.randint(1, 8))
            ),
        ]
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}" for paragraph in paragraphs
        )
        menu = (
            "<ul>"
            + "".join(
                f"<li><a href='/'>{generate_random_text(rng, 2)}</a>" for _ in range(5)
            )
            + "</ul>"
        )
        page = LAYOUTS[layout].format(
            article=article,
            menu=menu,
            other=generate_random_text(rng, rng.randint(3, 90)),
        )
        n_exact_matches += classifier.main_text(page) == " ".join([title, *paragraphs])
    assert n_exact_matches >= (90 if layout in ("bare", "nameless") else 100)


def test_extraction_handles_entities_whitespace_and_malformed_html(spark, classifier):
    # Several of these pages are intentionally malformed.
    expected_by_html = {
        None: "",
        "": "",
        "<article><p> a&amp;b &#233;&eacute;\n\tc<b>d</b><br>e &lt;p&gt;</p><p>f</p></article>": "a&b éé cd e <p> f",
        "<title>t</title><style>p{}</style><article><p>a<!-- b -->c<script>'</p>'</script>d</div></b><p>e": "acd e",
        "<head><title>never closed</title><body><main><h1>a</h1><p>b c</p></main>": "a b c",
        f"<article><p>&#{'0' * 5000}65; &#{'9' * 5000}; R&D": "A \ufffd R&D",
        "<article><p>cut off" + "<a href='" * 20_001: "cut off",
        "<article><![odd[ x ]]><p>🙂 1 < 2</p><button>no</button>": "🙂 1 < 2",
        "<article>"
        + "<div><b>" * 3000
        + "<p>"
        + "deep " * 50_000: " ".join(["deep"] * 50_000),
    }
    pages_df = create_documents_df(
        spark, [(None, None, page) for page in expected_by_html], "page_id url html"
    )
    assert_rows_equal(
        classifier.extract(pages_df),
        [(None, None, text) for text in expected_by_html.values()],
    )
