"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, with ``docs`` read from Parquet.  All but the last return the
columns of ``docs``; each result is written as Parquet and read again, so a
lost executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import line_dedup, mixing, quality, sampled_pieces, simhash
from clicktrail.llm.queries import LANGUAGES, SOURCE_WEIGHTS
from clicktrail.session import ensure_checkpoint_dir, new_work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a key for each row, since ids may be null or repeated.

    The key is the row's place in its file, so it is the same in every scan.
    """
    file = F.unhex(F.md5(F.col("_metadata.file_path").cast("binary")))
    return docs.select("*", F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row")).alias("row_key"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    keyed = _keyed(docs)
    kept = quality.score_quality(keyed, labels, LANGUAGES, carried=["row_key"]).filter("kept")
    return keyed.join(kept.select("row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share."""
    cleaned = line_dedup.drop_common_lines(docs)
    columns = [F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return cleaned.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the largest id of each group of similar texts.

    A shared line is left only in the largest id that held it, so smaller ones
    can only have a shared line that this document never held.
    """
    keyed = _keyed(docs)
    return keyed.join(simhash.largest_of_groups(keyed, "row_key"), "row_key", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages drawn from each source up to its target; each keeps its document's id."""
    ensure_checkpoint_dir(spark)
    keyed = _keyed(docs)
    _, pieces = mixing.mix_sources(keyed, SOURCE_WEIGHTS, 1.5, carried=["row_key"])
    mixed = mixing.mixed_texts(keyed, pieces, id_col="row_key")
    return mixed.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of each passage, with a check that they decode to it."""
    model = sampled_pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sampled_pieces.encode_documents(docs, model)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_common_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the encoded passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
