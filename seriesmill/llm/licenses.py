"""License detection using the Dice coefficient of word bigrams, implemented with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.documents import select_texts_parallel, select_texts
from seriesmill.llm.license_templates import TEMPLATES

MAX_TEMPLATE_CHARACTERS = 16 << 20
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_COPYRIGHT_HOLDER_PATTERN = r"copyright\s*(?:\(c\)|©|[0-9]{4})[^\n.]{0,60}"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_ROUNDING_TOLERANCE = 1e-9


def _normalise_text(text_col: str) -> Column:
    """Lowercase the text, standardise the spelling of "license" and strip copyright holders, which vary by copy."""
    return F.regexp_replace(
        F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens")),
        _COPYRIGHT_HOLDER_PATTERN,
        "",
    )


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Replace the ``passage`` column with ``pairs`` (all word bigrams, in order) and ``bigrams`` (deduplicated)."""
    words = passages.withColumn(
        "words", F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0)
    )
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("words", 1, n_pairs),
        F.slice("words", 2, n_pairs),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return (
        words.withColumn("pairs", pairs)
        .withColumn("bigrams", F.array_distinct("pairs"))
        .drop("passage", "words")
    )


def _passages(documents: DataFrame, anchor_bigrams: Sequence[str]) -> DataFrame:
    """Split each document containing an anchor bigram into distinct passages: full text, paragraphs and lines."""
    first_words = sorted({bigram.partition(" ")[0] for bigram in anchor_bigrams})

    def contains_anchor(words: Column) -> Column:
        def is_anchor_start(word: Column, pos: Column) -> Column:
            return word.isin(first_words) & F.concat_ws(
                " ", word, F.get(words, pos + 1)
            ).isin(list(anchor_bigrams))

        return F.size(F.filter(words, is_anchor_start)) > 0

    texts = select_texts_parallel(documents).select(
        "doc_id", _normalise_text("text").alias("text")
    )
    # The single-element array binds the words to a lambda variable, so the regex is not re-evaluated for each word.
    texts = texts.filter(
        F.exists(
            F.array(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)),
            contains_anchor,
        )
    )
    passages = F.array_distinct(
        F.concat(
            F.array("text"),
            F.split("text", _PARAGRAPH_BREAK_PATTERN),
            F.split("text", "\n"),
        )
    )
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    return texts.select(
        "doc_id", "text_id", F.posexplode(passages).alias("passage_no", "passage")
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Apply non-maximum suppression: select matches best first, dropping any over half covered by a selected match."""

    def append_unless_covered(acc: Column, match: Column) -> Column:
        def covers_match(other: Column) -> Column:
            return (
                2
                * (F.least(match.end, other.end) - F.greatest(match.start, other.start))
                > match.end - match.start
            )

        return F.when(F.exists(acc, covers_match), acc).otherwise(
            F.array_append(acc, match)
        )

    return F.aggregate(
        F.sort_array(matches),
        F.array_append(F.array(), F.array_min(matches)),
        append_unless_covered,
    )


def match_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return (doc_id, license, dice) for each license matching a document's full text, a paragraph, line or window.

    Each text, paragraph and line is assigned its most similar (license, text) template, with ties broken by name. Two
    filters prune templates without false negatives. The length filter requires bigram set sizes that satisfy
    2 min(a, b) >= min_dice (a + b). The prefix filter requires one of the template's longest bigrams (its anchors) to
    occur, since a match can only miss a limited number. Documents without an anchor are dropped before splitting.

    A window is as long as the template, if the text allows, and is aligned with it on an anchor bigram regardless of
    line breaks. Related licenses share wording, so only the best of overlapping windows is kept. Windows are ranked by
    shared bigram count times Dice coefficient, which favours a full license over another license contained in it.

    Templates are broadcast and only matches are shuffled. Rows with the same id are treated as one document.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates are broadcast, so they may hold at most {MAX_TEMPLATE_CHARACTERS} characters."
        )
    threshold = min_dice - _ROUNDING_TOLERANCE
    names, texts = (
        F.lit([template[field] for template in templates]).cast("array<string>")
        for field in (0, 1)
    )
    raw_templates = documents.sparkSession.range(
        len(templates), numPartitions=1
    ).select(
        F.col("id").alias("template"),
        F.get(names, "id").alias("license"),
        F.get(texts, "id").alias("passage"),
    )
    template_bigrams = _with_bigrams(
        raw_templates.withColumn("passage", _normalise_text("passage"))
    ).withColumnRenamed("bigrams", "wanted")
    longest_first = F.sort_array(
        F.transform(
            "wanted", lambda pair: F.struct(-F.length(pair), pair.alias("pair"))
        )
    )
    max_missing = F.size("wanted") - F.ceil(
        F.size("wanted") * threshold / (2 - threshold)
    )
    anchor_bigram = F.explode(
        F.slice(longest_first["pair"], 1, (max_missing + 1).cast("int"))
    ).alias("bigram")
    anchor_index = template_bigrams.select(
        "template", "pairs", F.size("wanted").alias("n_wanted"), anchor_bigram
    )
    anchor_positions = F.array_compact(
        F.transform("pairs", lambda pair, pos: F.when(pair == F.col("bigram"), pos))
    )
    anchor_index = anchor_index.withColumns(
        {"places": anchor_positions, "length": F.size("pairs")}
    ).drop("pairs")
    passages = _passages(
        documents,
        sorted({bigram for (bigram,) in anchor_index.select("bigram").collect()}),
    )

    passage_bigrams = _with_bigrams(passages).select(
        "*", F.posexplode_outer("pairs").alias("place", "bigram")
    )
    passage_size = F.size("bigrams")
    template_size = F.col("n_wanted")
    # A null alignment means the entire passage is compared. Windows are sliced only from the full text (passage 0).
    passage_alignment = F.when(
        2 * F.least(passage_size, template_size)
        >= threshold * (passage_size + template_size),
        F.array(F.lit(None).cast("int")),
    )
    window_alignments = F.when(F.col("passage_no") == 0, F.col("places"))
    alignments = F.concat(
        passage_alignment.otherwise(F.array()), window_alignments.otherwise(F.array())
    )
    candidates = passage_bigrams.join(F.broadcast(anchor_index), "bigram").withColumn(
        "alignment", F.explode_outer(alignments)
    )
    is_window = F.col("alignment").isNotNull()
    candidates = candidates.filter(is_window | passage_alignment.isNotNull()).join(
        F.broadcast(template_bigrams.drop("pairs")), "template"
    )

    start = F.when(
        is_window, F.expr("greatest(least(place - alignment, size(pairs) - length), 0)")
    ).otherwise(0)
    candidate_bigrams = F.when(
        is_window, F.array_distinct(F.slice("pairs", start + 1, "length"))
    ).otherwise(F.col("bigrams"))
    n_shared = F.size(F.array_intersect(candidate_bigrams, "wanted"))
    matches = candidates.withColumn(
        "dice", 2 * n_shared / (F.size(candidate_bigrams) + template_size)
    ).filter(F.col("dice") >= threshold)
    end = F.when(is_window, start + F.col("length")).otherwise(F.size("pairs"))
    sort_keys = F.when(is_window, -n_shared * F.col("dice")), -F.col("dice"), "license"
    match = F.struct(*sort_keys, start.alias("start"), end.alias("end"), "dice")
    grouped_matches = matches.groupBy("doc_id", "text_id", "passage_no", is_window).agg(
        F.collect_set(match).alias("matches")
    )
    best_matches = grouped_matches.select(
        "doc_id", F.inline(_suppress_overlapping_matches(F.col("matches")))
    )
    return best_matches.groupBy("doc_id", "license").agg(F.max("dice").alias("dice"))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return doc_id, the best ``license``, its ``dice`` and all matched ``licenses`` for each row with a non-null id.

    If ``match_licenses`` finds no match, as for null or empty texts, ``license`` and ``dice`` are null and ``licenses``
    is empty. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    matches_by_doc = match_licenses(documents, templates, min_dice).groupBy("doc_id")
    license_summary = matches_by_doc.agg(
        F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"),
        F.max("dice").alias("dice"),
        F.sort_array(F.collect_list("license")).alias("licenses"),
    )
    result = (
        select_texts(documents).select("doc_id").join(license_summary, "doc_id", "left")
    )
    return result.withColumn("licenses", F.coalesce("licenses", F.array()))
