"""Test license template automata on synthetic notices and against equivalent regular expressions."""

import random
import re

import pyarrow as pa
import pytest

from spindrift.llm.licenses import LICENSES, Template, scan_licenses
from spindrift.llm.licenses.scan import LicenseScanner
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows, get_physical_plan


def scan_license_labels(text: str) -> list[str]:
    return [
        match["label"]
        for match in LicenseScanner(LICENSES).scan(pa.array([text]))[1][0].as_py()
    ]


def render_template(template: Template) -> str:
    """Render the template with all optional regions and the first alternative of each choice."""
    text = re.sub(r'<<var;[^>]*match="\.[^>]*>>', " Example ", template.markup)
    text = re.sub(r'<<var;[^>]*match="([^"|]*)[^>]*>>', r" \1 ", text)
    return re.sub(r"<<\w+>>", " ", text)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        (" * LICENSED under\n * MIT licence", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        (
            "It is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        ("Distributed under the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        (
            "Available under a Creative Commons Attribution-Share Alike 3.0",
            ["cc-by-sa-3.0"],
        ),
        ("Released under the famous MIT License.", []),
        ("They studied at MIT. License fees were high.", []),
    ],
)
def test_detects_license_notices(text, labels):
    assert scan_license_labels(text) == labels


def test_rendered_template_matches_only_its_own_label():
    for template in LICENSES:
        assert set(scan_license_labels(render_template(template))) == {template.label}


def test_changing_one_required_word_prevents_match():
    text = render_template(LICENSES[0])
    assert scan_license_labels(
        text.replace("Example", "THE AUTHORS OR COPYRIGHT HOLDERS")
    ) == ["mit"]
    assert (
        scan_license_labels(text.replace("free of charge", "not free of charge")) == []
    )
    assert scan_license_labels(text.replace("sublicense, ", "")) == []


@pytest.mark.parametrize("label", ["mit", "isc", "bsd-2-clause", "bsd-3-clause"])
@pytest.mark.parametrize("count", [2, 500])
def test_matches_copyright_holder_list_of_any_length(label, count):
    text = render_template(
        next(template for template in LICENSES if template.label == label)
    )
    holders = ", ".join(
        f"the Be Liable As Is Society {number}" for number in range(count)
    )
    text_with_holders = re.sub(r"(of|BY|AND|SHALL)\s+Example", rf"\1 {holders}", text)
    assert holders in text_with_holders and scan_license_labels(text_with_holders) == [
        label
    ]
    assert (
        scan_license_labels(
            text_with_holders.replace("LIABLE FOR ANY", "LIABLE FOR SOME")
        )
        == []
    )


def test_holder_wildcard_does_not_span_documents_or_consume_next_license():
    full_text = render_template(LICENSES[0])
    head, tail = full_text.split("Example")
    texts = [
        f"{head} someone",
        f"else {tail}",
        head + tail,
        full_text,
        head + full_text,
        full_text + full_text,
    ]
    n_words, matches_by_text, _ = LicenseScanner(LICENSES).scan(pa.array(texts))
    size, end = n_words[3:5]
    spans = [
        [(match["start"], match["end"]) for match in row]
        for row in matches_by_text.to_pylist()
    ]
    assert spans == [
        [],
        [],
        [],
        [(0, size)],
        [(end - size, end)],
        [(0, size), (size, 2 * size)],
    ]


def test_rejects_unbounded_wildcard_without_terminator():
    with pytest.raises(ValueError, match="broken"):
        LicenseScanner([Template("broken", 'a <<var;match=".+">>')])


def test_automaton_matches_equivalent_regex():
    markup = """<<beginOptional>> c <<endOptional>> a <<var;name="x";match=".{0,2}">> b
        <<beginOptional>> <<var;name="y";match="a a|c">> <<beginOptional>> b <<endOptional>>
        <<endOptional>>"""
    pattern = re.compile("c?a.{0,2}b((aa|c)b?)?")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcx", k=rng.randrange(12))) for _ in range(500)]
    _, matches_by_text, _ = LicenseScanner([Template("t", markup)]).scan(
        pa.array(map(" ".join, texts))
    )
    for text, matches in zip(texts, matches_by_text.to_pylist()):
        offsets = range(len(text) + 1)
        spans = [
            (a, b) for a in offsets for b in offsets if pattern.fullmatch(text[a:b])
        ]
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        assert [(match["start"], match["end"]) for match in matches] == maximal_spans


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<what>>",
        'a <<var;match="(x)+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="broken"):
        LicenseScanner([Template("broken", markup)])


def test_handles_edge_case_rows_and_clashing_columns(spark):
    notice = "Released under the MIT License."
    cases = [
        (1, None, 0, [], 0.0),
        (2, "", 0, [], 0.0),
        (3, "l'été_2 Released under", 5, [], 0.0),
        (4, "the MIT License", 3, [], 0.0),
        (None, notice, 5, [0], 1.0),
        (None, notice, 5, [0], 1.0),
        (5, "word " * 999_995 + notice, 10**6, [999_995], 5e-6),
    ]
    input_df = documents(spark, [case[:2] for case in cases]).coalesce(1)
    scanned_df = scan_licenses(with_clashing_columns(input_df, "matches", "n_words"))
    assert_rows(
        scanned_df.select("doc_id", "text", "n_words", "matches.start", "coverage"),
        cases,
    )
    assert_clashing_columns_kept(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
