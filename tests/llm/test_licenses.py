"""Test license detection by text matching and inheritance from the nearest directory. All files are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from terrashelf.llm.license_templates import TEMPLATES
from terrashelf.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    with_conflicting_columns,
)

LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}
CODE = "\n".join(f"value_{i} = compute(item{'x' * i}, {i})" for i in range(150))
PROSE = "The harbour office opens at nine. Boats leave when the tide allows.\n" * 30


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return scan_licenses(files_df, **options).orderBy("doc_id").collect()


def test_detects_headers_and_notices_without_false_positives(spark):
    def format_header(text):
        return textwrap.indent(
            f"Copyright 2020 Nobody.\nAll rights reserved.\n{textwrap.fill(text, 60)}",
            "# ",
        )

    cases = [
        (f"{format_header(text)}\n\n{CODE}", name)
        for name, text in LONGEST_TEMPLATES.items()
        if len(text) > 150
    ]
    cases += [
        (f"{PROSE}{text}\n{PROSE}", name)
        for name, text in TEMPLATES
        if len(text) <= 150
    ]
    cases += [
        (f"{PROSE * 300}Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "Tides vary. This work is licensed under the GNU General Public License, version 3. Mind the gap.",
            "GPL-3.0",
        ),
        ("Distributed under the MIT license", "MIT"),
        ("You need a license to sail here, and the copyright office is closed.", None),
        ("The license is under the seat.", None),
        (CODE, None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    results = run_license_scan(
        spark, [(f"{i}.py", text) for i, (text, _) in enumerate(cases)]
    )
    assert [row.license for row in results] == [name for _, name in cases]


def test_detects_notice_embedded_in_text(spark):
    filler = "boats leave the harbour when tides allow "
    cases = [
        (
            "This project is licensed under the MIT License - see the LICENSE.md file for details",
            "MIT",
        ),
        ("Copyright 2020 Acme Corp, licensed under the MIT License", "MIT"),
        (
            "# All rights reserved.\n# Acme tide tables, licensed under\n# the MIT License since spring 2020",
            "MIT",
        ),
    ]
    for i, (name, text) in enumerate(TEMPLATES):
        inline_notice = " ".join(word.rstrip(".") for word in text.split())
        cases.append((f"{filler * i}{inline_notice} {filler * (i % 2 * 20)}", name))
    results = run_license_scan(
        spark, [(f"{i}.py", text) for i, (text, _) in enumerate(cases)]
    )
    assert [(row.license, row.score) for row in results] == [
        (name, 1.0) for _, name in cases
    ]


def test_ignores_partial_notice_embedded_in_text(spark):
    texts = [
        "Photos by Acme Corp, some rights reserved by the owners",
        "The pilot was released under the terms of a harbour license last spring",
        "Acme tide tables are licensed under the Harbour License - see the office for details",
    ]
    _, *results = run_license_scan(
        spark,
        [("LICENSE", LONGEST_TEMPLATES["ISC"]), *(("x.py", text) for text in texts)],
    )
    assert [(row.license, row.origin) for row in results] == [
        ("ISC", "inherited")
    ] * len(texts)


def test_inherits_from_nearest_license_file(spark):
    cases = {
        ("a/LICENSE", LONGEST_TEMPLATES["MIT"]): ("MIT", "own", "a/LICENSE"),
        ("a/x.py", CODE): ("MIT", "inherited", "a/LICENSE"),
        ("a/b/c/d/x.py", None): ("MIT", "inherited", "a/LICENSE"),
        ("a/b/LICENSE.md", "See the license page of the site."): (
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/b/license.py", LONGEST_TEMPLATES["ISC"]): ("ISC", "own", "a/b/license.py"),
        ("a/v/COPYING.txt", LONGEST_TEMPLATES["GPL-2.0"]): (
            "GPL-2.0",
            "own",
            "a/v/COPYING.txt",
        ),
        ("a/v/w/x.py", ""): ("GPL-2.0", "inherited", "a/v/COPYING.txt"),
        ("a/v/w/x.py", LONGEST_TEMPLATES["MPL-2.0"]): ("MPL-2.0", "own", "a/v/w/x.py"),
        ("ab/x.py", CODE): (None, "none", None),
        ("x.py", CODE): (None, "none", None),
        (None, CODE): (None, "none", None),
        (None, LONGEST_TEMPLATES["ISC"]): ("ISC", "own", None),
    }
    assert [
        (row.license, row.origin, row.stated_in)
        for row in run_license_scan(spark, cases)
    ] == list(cases.values())


def test_handles_root_license_ties_duplicate_rows_and_passthrough_columns(spark):
    rows = [
        ("LICENSE-MIT", LONGEST_TEMPLATES["MIT"]),
        ("LICENSE-APACHE", LONGEST_TEMPLATES["Apache-2.0"]),
    ]
    rows += [("a/x", ""), ("a/x", ""), (None, "")]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "path string, text string"),
        "license",
        "directory",
        "own",
    )
    result_df = scan_licenses(
        files_df, keep=["directory", "odd.name", "license"]
    ).where("origin != 'own'")
    inherited_row = (
        "mine",
        "mine",
        "a/x",
        "Apache-2.0",
        1.0,
        "inherited",
        "LICENSE-APACHE",
    )
    assert collect_sorted_rows(result_df) == [
        inherited_row,
        inherited_row,
        ("mine", "mine", None, None, None, "none", None),
    ]


def test_score_matches_tf_idf_cosine_similarity(spark):
    templates = [("A", "license red red green"), ("B", "license green blue")]
    idf = {"license": math.log(2), "green": math.log(2)}

    def compute_unit_vector(text):
        counts = Counter(re.findall(r"\w+", text))
        weights = {
            term: (1 + math.log(count)) * idf.get(term, math.log(3))
            for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "license red pink pink green"
    cosine = sum(
        weight * compute_unit_vector(templates[0][1]).get(term, 0)
        for term, weight in compute_unit_vector(text).items()
    )
    (row,) = run_license_scan(spark, [("x", text)], templates=templates, min_score=0.1)
    assert (row.license, row.score) == ("A", pytest.approx(cosine, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
