"""Corpus preparation applied to whole tables, with production parameters.

Each function takes ``(spark, tables_dir)`` and reads the tables ``documents``,
``pages`` and ``labels``.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import exact_dedup, line_dedup, mixing, phrases, quality, sampled_pieces, sharding, simhash, token_counts, toxicity, url_rules
from clicktrail.session import ensure_checkpoint_dir

SHARDS = [f"shard-{n:03d}" for n in range(256)]
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
LANGUAGES = ("de", "en", "es", "fr")
#: Host, path and verdict; the longest rule that fits a URL decides.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, by id: ``doc_id, source, n_chars, shard``."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, ["doc_id"], SHARDS)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    counter = token_counts.load_counter(_tokenizer("byte_bpe_50k.json"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), counter, CONTEXT_TOKENS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    ensure_checkpoint_dir(spark)
    rows, pieces = mixing.mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, 1.5)
    return mixing.taken_words(rows, pieces)


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text that stays, for every document."""
    cleaned = line_dedup.drop_common_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), LANGUAGES)


def sampled_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with the check that it decodes to the text."""
    model = sampled_pieces.PieceModel(_tokenizer("piece_bpe_32k.model"))
    return sampled_pieces.encode_documents(_table(spark, tables_dir, "documents"), model)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document; the newest (largest id) stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and group of similar texts of every document."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a quarter of the ids, which are held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    labels = _table(spark, tables_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out, "score", "predicted")
