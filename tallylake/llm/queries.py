"""Report queries that run the corpus operators on a data directory and summarize the results.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import pieces, secret_scan, url_filter, warc
from tallylake.llm.capture_index import CaptureIndex
from tallylake.llm.decontamination import score_contamination
from tallylake.llm.language import LanguageProfiles, identify_language
from tallylake.llm.minhash import SimilarityConfig, find_near_duplicates
from tallylake.llm.pseudonyms import pseudonymize
from tallylake.llm.repeats import remove_duplicate_substrings
from tallylake.sources.inputs import get_input_location
from tallylake.sources.scratch import create_scratch_folder

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Spark redacts config values in its logs when the config key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tallylake.pseudonymSecret"
_DEMO_KEY = "a public key for trial runs, which protects nothing"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_input_location(data_dir, name))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key.

    Falls back to a public demo key, which lets anyone recover the original values.
    """
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE dropout and check that the ids round-trip."""
    return pieces.encode(
        read_table(spark, data_dir, "documents"), pieces.PieceModel.load()
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report substring deduplication stats per document, with a digest of the remaining text.

    A duplicate is a span of at least 50 bytes that also appears in an earlier document.
    """
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, following redirects and canonical links."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a detector on the labeled findings, then list and count each document's secrets.

    ``spans`` lists every secret as ``kind:start:end``; ``base_sha256`` hashes the same list for
    regex matches only. Both are sorted by start, then kind, and use full match offsets, so an
    assignment's span starts at the variable name.
    """

    def count_secrets(kind: str) -> Column:
        kind_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(kind_spans).cast("long").alias(f"n_{kind}")

    def to_sort_entry(span: Column) -> Column:
        kind, start = span["kind"], span["match_start"]
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), kind)
        formatted = F.concat_ws(":", kind, start, span["end"])
        return F.struct(
            start.alias("start"), rank.alias("rank"), formatted.alias("worded")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_entry))["worded"], ","
        )

    regex_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.MODEL_KIND
    )
    return secret_scan.scan_secrets(docs, secret_scan.train_detector(findings)).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop("n_rows")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(
        docs, LanguageProfiles.learn(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and kinds of PII replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_replaced = F.size("pii_kinds").cast("long").alias("n_replaced")
    return pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", n_replaced, "pii_kinds"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages in a scratch directory, then read each record back by URL."""
    pages = read_table(spark, data_dir, "pages")
    scratch_dir = create_scratch_folder(spark)
    index = CaptureIndex.build(
        warc.write_archives(pages, scratch_dir), f"{scratch_dir}/index"
    )
    records = warc.read_records(index.captures_of(pages), scratch_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for contamination by exact or edited copies of ``benchmark`` items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return score_contamination(docs, benchmark)
