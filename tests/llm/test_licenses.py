"""Test the pruned licence scan against a brute-force comparison of all passages, windows and templates."""

import math
import random
import re
import textwrap

import pytest

from seriesmill.llm import jobs
from seriesmill.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from seriesmill.llm.licenses import match_licenses, scan_licenses
from tests.llm.support import DOCS_WITH_IDS, documents, get_physical_plan, generate_text

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def word_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(word_bigrams(text))


def reference_windows(text, min_dice):
    doc_bigrams = word_bigrams(text)
    matches = []
    selected_spans = []
    for name, template in TEMPLATES:
        template_bigrams, template_set = word_bigrams(template), bigrams(template)
        max_missing = len(template_set) - math.ceil(
            len(template_set) * min_dice / (2 - min_dice) - 1e-9
        )
        anchors = set(
            sorted(template_set, key=lambda pair: (-len("".join(pair)), pair))[
                : max_missing + 1
            ]
        )
        offsets = {
            i - j
            for i, a in enumerate(doc_bigrams)
            if a in anchors
            for j, b in enumerate(template_bigrams)
            if a == b
        }
        for start in {
            max(min(offset, len(doc_bigrams) - len(template_bigrams)), 0)
            for offset in offsets
        }:
            window = set(doc_bigrams[start : start + len(template_bigrams)])
            dice = 2 * len(window & template_set) / (len(window) + len(template_set))
            matches += [
                (
                    -len(window & template_set) * dice,
                    -dice,
                    name,
                    start,
                    start + len(template_bigrams),
                )
            ] * (dice >= min_dice)
    for _, neg_dice, name, start, end in sorted(matches):
        positions = set(range(start, end))
        if all(
            2 * len(positions & other) <= len(positions) for other in selected_spans
        ):
            selected_spans.append(positions)
            yield name, -neg_dice


def test_finds_sample_notices_without_false_positives(spark, tables, texts):
    report = jobs.license_report(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|ExistingRDD",
        get_physical_plan(report),
    )
    rows = sorted(report.collect())
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        assert {
            NOTICES[line] for line in texts[row.doc_id].split("\n") if line in NOTICES
        } <= set(row.licenses)
        assert not row.licenses or re.search("(?i)license|rights", texts[row.doc_id])
    assert {row.license for row in rows} == {None, *NOTICES.values()}


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, lines = random.Random(0), []
    for _, template in [*rng.sample(TEMPLATES, 80), *TEMPLATES[:12] * 6]:
        # Deliberately perturb the licence text by replacing words and truncating it.
        words = [
            word if rng.random() > 0.08 else "changed" for word in template.split()
        ]
        lines.append(" ".join(words[: round(len(words) * rng.uniform(0.6, 1.2))]))
    template_sets, expected = [
        (name, bigrams(template)) for name, template in TEMPLATES
    ], []
    for doc_id, doc_set in enumerate(map(bigrams, lines)):
        neg_dice, name = min(
            (-2 * len(doc_set & other) / (len(doc_set) + len(other)), name)
            for name, other in template_sets
        )
        expected += [(doc_id, name, -neg_dice)] * (-neg_dice >= min_dice)
    assert 20 < len(expected) < len(lines)
    expected += [
        (doc_id, *match)
        for doc_id, line in enumerate(lines)
        for match in reference_windows(line, min_dice)
    ]
    expected = list({match[:2]: match for match in sorted(expected)}.values())
    assert (
        sorted(
            match_licenses(
                documents(spark, enumerate(lines)), min_dice=min_dice
            ).collect()
        )
        == expected
    )


def test_detects_full_texts_comment_blocks_and_single_line_notices(spark):
    header = textwrap.indent(textwrap.fill(LICENSE_TEXTS["Apache-2.0"], 50), "# ")
    rows = [
        (
            1,
            "Copyright (c) 2031 Nobody In Particular\n\n"
            + LICENSE_TEXTS["BSD-3-Clause"].upper(),
        ),
        (2, LICENSE_TEXTS["BSD-2-Clause"]),
        (3, f"{header}\n\n{generate_text(0, 500)}\nreleased under the MIT licence"),
        (4, "Released under the Homemade License."),
    ]
    actual = {
        row.doc_id: (row.dice, row.licenses)
        for row in scan_licenses(documents(spark, rows + rows)).collect()
    }
    assert actual == {
        1: (1, ["BSD-3-Clause"]),
        2: (1, ["BSD-2-Clause"]),
        3: (1, ["Apache-2.0", "MIT"]),
        4: (None, []),
    }


def test_detects_licenses_across_paragraphs_and_within_lines(spark):
    bsd2, bsd3 = (
        re.sub(r"\n(?=\d\.)", "\n\n", LICENSE_TEXTS[f"BSD-{n}-Clause"]) for n in (2, 3)
    )
    cases = {
        f"{bsd2}\n\n{generate_text(0, 900)}": ["BSD-2-Clause"],
        f"{bsd2}\n\nThe name of a file may be used to sort it. {generate_text(0, 900)}": [
            "BSD-2-Clause"
        ],
        f"{bsd3}\n\n{generate_text(0, 900)}": ["BSD-3-Clause"],
        f"{generate_text(1, 300)} {bsd2} Licensed under CC BY-NC 4.0 {bsd3}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "CC-BY-NC-4.0",
        ],
        f"{generate_text(1, 30_000)} {LICENSE_TEXTS['LGPL-3.0']} {generate_text(2, 300)}": [
            "LGPL-3.0"
        ],
        "Released under the MIT License. See LICENSE for details.": ["MIT"],
        "Released under the Homemade License. See LICENSE for details.": [],
    }
    rows = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert [(row.dice, row.licenses) for row in rows] == [
        (1 if names else None, names) for names in cases.values()
    ]


def test_handles_edge_case_rows_and_templates(awkward, nothing):
    templates = [
        ("later", "two words"),
        ("earlier", "Two, words!"),
        ("wordless", ""),
        ("short", "one"),
    ]
    expected = [
        (n, "earlier", 1, ["earlier"]) if n in (1, 2, 6) else (n, None, None, [])
        for n, _ in DOCS_WITH_IDS
    ]
    assert sorted(scan_licenses(awkward, templates).collect()) == expected
    assert match_licenses(awkward, []).count() == scan_licenses(nothing).count() == 0
