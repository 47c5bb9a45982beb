"""Corpus preprocessing: language ID, deduplication, decontamination, PII masking and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns. Handling of nulls, duplicate rows and empty tables is documented on
each stage's operator in ``tallylake.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.language import LanguageProfiles, drop_unidentified
from tallylake.llm.minhash import drop_near_duplicates
from tallylake.llm.pieces import PieceModel, encode
from tallylake.llm.pseudonyms import pseudonymize_text
from tallylake.llm.queries import get_pseudonym_key, read_table
from tallylake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit profiles for the labelled languages and drop texts that match none or have no letters."""
    return drop_unidentified(docs, LanguageProfiles.learn(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a test item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and recompute ``n_chars`` if the column is present."""
    masked = docs.withColumn(
        "text", pseudonymize_text(F.col("text"), get_pseudonym_key(spark))["text"]
    )
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return masked.withColumns(length_update)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into piece ids with merge dropout, verified by round-trip decoding."""
    return encode(docs, PieceModel.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
