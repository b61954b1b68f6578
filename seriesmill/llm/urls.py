"""Filter URLs with explicit rules and a learned tree of path templates, using only DataFrame operations."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.documents import text_or_empty
from seriesmill.runtime import join_summary, materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}"
# Matches repeated exclamation marks, symbol spam and keyword lists in HTML.
_SPAM_PATTERN = r"[!#$%*]{2}|&amp;&amp;|\x20\|\x20"
_PARENT_KEYS = ["host", "template"]
_RATE_BANDS = 4
_MAX_DISPLAY_SEGMENTS = 4


class Rule(NamedTuple):
    """A verdict, allow or block, for the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising a host's paths into templates and for rejecting templates.

    Numbers and long hexadecimal ids always become placeholders. A segment with fewer than ``min_pages`` pages becomes
    ``*``, and all segments beyond ``max_depth`` become ``**``. Siblings with at least ``min_pages`` labelled pages merge
    if their bad-page rates fall in the same 25% band and are less than ``max_z`` standard errors apart. A template's
    purity is its bad-page rate, smoothed with a pseudocount of ``prior_pages`` pages at the global rate.
    """

    min_pages: int = 5
    max_depth: int = 8
    max_z: float = 2.58
    prior_pages: float = 5.0
    reject_purity: float = 0.75


def is_spam_page(html: Column) -> Column:
    """Flag pages with more than one spam match per 100 characters. Use as a weak label when no better one exists."""
    return 100 * F.regexp_count(html, F.lit(_SPAM_PATTERN)).cast("long") > F.length(
        html
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence on ties."""
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict}.")
        matches = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        candidates.append(
            F.when(
                matches,
                F.struct(
                    F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalise_path_segments(max_depth: int) -> Column:
    """Split ``path`` into segments, replacing variable parts with placeholders."""
    normalised_path = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(normalised_path, "/"), "")
    truncated = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]


def _group_rates(branch_rates: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign a ``group`` to each parent's distinct rates, merging similar adjacent branches in (rate, segment) order.

    Siblings with equal rates always merge, so the window needs only one row per rate, holding its first and last
    sibling. Rates are ratios of page counts, so n labelled pages produce at most about n ** (2 / 3) rows.
    """
    counts = F.struct(
        "segment", F.col("labelled").cast("double").alias("labelled"), "bad"
    )
    rates = branch_rates.groupBy(*_PARENT_KEYS, "rate").agg(
        F.min(counts).alias("first"), F.max(counts).alias("last")
    )
    rate = F.col("rate")
    labelled = F.col("first.labelled")
    bad = F.col("first.bad")
    rate_window = Window.partitionBy(*_PARENT_KEYS).orderBy(rate)
    prev_rate, prev_labelled, prev_bad = (
        F.lag(name).over(rate_window) for name in ("rate", "last.labelled", "last.bad")
    )
    pooled_rate = F.try_divide(bad + prev_bad, labelled + prev_labelled)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(labelled + prev_labelled, labelled * prev_labelled)
    )
    bands = [
        F.least(F.floor(value * _RATE_BANDS), F.lit(_RATE_BANDS - 1))
        for value in (rate, prev_rate)
    ]
    is_similar = ((rate - prev_rate) ** 2 <= config.max_z**2 * variance) & (
        bands[0] == bands[1]
    )
    with_boundaries = rates.withColumn("apart", ~F.coalesce(is_similar, F.lit(False)))
    return with_boundaries.select(
        *_PARENT_KEYS, "rate", F.count_if("apart").over(rate_window).alias("group")
    )


def _merge_similar_branches(
    branches: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Name each branch after its group of similar siblings. Branches with too few labels to compare keep their name."""
    rate = F.when(
        F.col("labelled") >= max(config.min_pages, 1), F.col("bad") / F.col("labelled")
    )
    branch_rates = materialize(branches.withColumn("rate", rate))
    eligible = branch_rates.filter(F.col("rate").isNotNull())
    group_keys = [*_PARENT_KEYS, "group"]
    members = join_summary(
        eligible, _group_rates(eligible, config), [*_PARENT_KEYS, "rate"]
    )
    # Spark applies this limit per partition before the shuffle, so a large group never ends up in a single task.
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("segment"))
    top_members = members.withColumn("place", rank).filter(
        F.col("place") <= _MAX_DISPLAY_SEGMENTS + 1
    )
    groups = top_members.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("segment")).alias("segments")
    )
    ellipsis = F.when(F.size("segments") > _MAX_DISPLAY_SEGMENTS, "...")
    display_text = F.concat_ws(
        "|", F.slice("segments", 1, _MAX_DISPLAY_SEGMENTS), ellipsis
    )
    name = F.when(
        F.size("segments") > 1, F.concat(F.lit("("), display_text, F.lit(")"))
    ).otherwise(display_text)
    merged = join_summary(
        members, groups.select(*group_keys, name.alias("name")), group_keys
    ).select(*_PARENT_KEYS, "segment", "name")
    return merged.union(
        branch_rates.filter(F.col("rate").isNull()).select(
            *_PARENT_KEYS, "segment", F.col("segment").alias("name")
        )
    )


def _extend_templates(
    shapes: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Extend each shape's template by one segment. Merged branches share a subtree at all deeper levels."""
    shapes = shapes.withColumn("segment", F.get("shape", level))
    active_shapes = shapes.filter(F.col("segment").isNotNull())
    branches = (
        active_shapes.groupBy(*_PARENT_KEYS, "segment")
        .agg(*_count_aggregates())
        .filter(F.col("pages") >= config.min_pages)
    )
    with_names = shapes.join(
        materialize(_merge_similar_branches(branches, config)),
        [*_PARENT_KEYS, "segment"],
        "left",
    )
    next_segment = F.when(F.col("segment") == "**", "**").when(
        F.col("segment").isNotNull(), F.coalesce("name", F.lit("*"))
    )
    return materialize(
        with_names.withColumn(
            "template", F.concat_ws("/", "template", next_segment)
        ).drop("segment", "name")
    )


def learn_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each distinct host and shape from (host, shape, is_bad) rows.

    The trees of all hosts are built together, one level at a time, from counts per shape. A host's rows are never
    collected into a single task.
    """
    counts = (
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    shapes = materialize(
        urls.groupBy("host", "shape").agg(*counts).withColumn("template", F.lit(""))
    )
    depth, global_rate = shapes.agg(
        F.max(F.size("shape")), F.try_divide(F.sum("bad"), F.sum("labelled"))
    ).first()
    for level in range(depth or 0):
        shapes = _extend_templates(shapes, level, config)
    purity = F.try_divide(
        F.sum("bad") + config.prior_pages * (global_rate or 0.0),
        F.sum("labelled") + config.prior_pages,
    )
    purities = shapes.groupBy(*_PARENT_KEYS).agg(
        F.when(F.sum("labelled") > 0, purity).alias("purity")
    )
    return join_summary(shapes, purities, _PARENT_KEYS).select(
        "host", "shape", "template", "purity"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, template and purity.

    The longest matching rule sets the verdict; otherwise a page is blocked if its template reaches ``reject_purity``.
    The tree is trained on rule verdicts, falling back to ``is_bad``, which is null for unlabelled pages. A template
    without labels has null purity and is allowed.

    The host follows the first ``://``, with A-Z lower-cased, and the path ends before any query or fragment. Both are
    empty if the URL is null or has no ``://``. Duplicate rows and rows with a null id are classified normally. URLs are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    with_rules = parsed.withColumn("fitting", _match_longest_rule(rules)).select(
        "*", "fitting.*"
    )
    urls = with_rules.withColumn("shape", _normalise_path_segments(config.max_depth))
    templates = learn_templates(
        urls.withColumn("is_bad", F.coalesce(F.col("verdict") == "block", "is_bad")),
        config,
    )
    template_verdict = F.when(
        F.col("purity") >= config.reject_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("verdict", template_verdict).alias("verdict")
    with_templates = join_summary(urls, templates, ["host", "shape"])
    return with_templates.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )
