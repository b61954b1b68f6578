"""Test secret scanning and guess cost estimation. All credentials in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm import jobs
from seriesmill.llm.guess_cost import (
    SEGMENT_COST,
    find_min_cost_segments,
    guess_cost,
    patterns,
    rank_words,
)
from tests.llm.support import documents

RANKS = rank_words(["summer", "horse"])
FRAGMENTS = ["pass", "word", "Horse", "1999", "0102", "qwer", "aa", "7", "%", "İ"]
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = (
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, matches, group, min_length in detectors
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("Summer1987-05-21", ["word", "date"]),
        ("p@ssw0rdzxcvbn", ["word", "walk"]),
        ("esrohxk9xk9xk9", ["word", "repeat"]),
        ("h7Qp0vhorse", ["brute force", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    assert [segment.kind for segment in find_min_cost_segments(value, RANKS)] == kinds


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=5))
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    matches = list(patterns(value, RANKS))

    @cache
    def min_cost_from(start):
        candidates = [(end, end - start) for end in range(start + 1, len(value) + 1)]
        candidates += [
            (pattern.end, pattern.cost) for pattern in matches if pattern.start == start
        ]
        return min(
            (cost + SEGMENT_COST + min_cost_from(end) for end, cost in candidates),
            default=-SEGMENT_COST,
        )

    assert guess_cost(value, RANKS) == pytest.approx(min_cost_from(0))


def test_sample_report_matches_regex_reference(spark, tables, texts):
    rows = sorted(jobs.secret_report(spark, tables).collect())
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == span_strings
    assert any("credential" in row.spans for row in rows)
