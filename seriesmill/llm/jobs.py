"""Jobs that run the text operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.chat import format_conversations
from seriesmill.llm.decontamination import mark_contaminated
from seriesmill.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from seriesmill.llm.licenses import scan_licenses
from seriesmill.llm.packing import PackingConfig, tokenise_into_pieces, pack_pieces
from seriesmill.llm.quality import rank_by_labels
from seriesmill.llm.secret_scan import (
    FORM_KINDS,
    describe_spans,
    find_secrets,
    frequent_words,
)
from seriesmill.llm.simhash import group_near_duplicates
from seriesmill.llm.tables import read_table
from seriesmill.llm.token_files import read_token_files, write_token_files
from seriesmill.llm.urls import Rule, classify_urls, is_spam_page
from seriesmill.runtime import input_bytes, scratch_path, task_count

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_CORPUS_BYTES_PER_BUCKET = 4 << 30


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, tables, "labels").filter(~held_out())


def get_or_create_digest_index(
    documents: DataFrame, path: str | None = None
) -> DigestIndex:
    """Open or create the index at ``path`` (default: a shared scratch path), scaling bucket count to the corpus."""
    spark = documents.sparkSession
    n_buckets = max(
        task_count(spark), input_bytes(documents) // _CORPUS_BYTES_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return DigestIndex(
        spark, path or scratch_path(spark, "digests"), min(n_buckets, max_buckets)
    )


def build_packing_plan(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence, replacing its token ids with a checksum."""
    config = PackingConfig(tokens=4096)
    chunks = tokenise_into_pieces(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizers),
        end_id=1,
        max_tokens=config.tokens,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), config
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the licences declared in each document."""
    return scan_licenses(read_table(spark, tables, "documents"))


def export_token_ids(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as encoded token ids, then read back each document's location, length and checksum."""
    output = output or scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_files(
        read_table(spark, tables, "documents"), output, tokenizer_path, end_id=0
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout split."""
    ranked = rank_by_labels(
        read_table(spark, tables, "documents"), read_training_labels(spark, tables)
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return ranked.select("doc_id", held_out().alias("held_out"), "score", predicted)


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Render each conversation with the default chat template, including turn and loss mask spans."""
    return format_conversations(read_table(spark, tables, "conversations"))


def exact_copies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map each document to its canonical exact duplicate. ``output`` is the index path; later runs append to it."""
    documents = read_table(spark, tables, "documents")
    return mark_exact_duplicates(
        documents, get_or_create_digest_index(documents, output)
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and group near-duplicates within Hamming distance 3."""
    groups = group_near_duplicates(
        read_table(spark, tables, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_documents(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences using best-fit bin packing."""
    return build_packing_plan(read_table(spark, tables, "documents"), tokenizers)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to spam statistics for its path template."""
    return classify_urls(
        read_table(spark, tables, "pages"), URL_RULES, is_spam_page(F.col("html"))
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's secret counts per known format, a digest of those spans, and all detected spans."""
    documents = read_table(spark, tables, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(documents, frequent_words(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORM_KINDS
        ),
        F.sha2(describe_spans(filter_spans(*FORM_KINDS)), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return mark_contaminated(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
