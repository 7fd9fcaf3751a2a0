"""From raw documents to token ids: the stages that clean a training corpus, in order.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``. Each stage takes what the
one before kept, written as Parquet below the shared checkpoint folder and read again, so a lost
executor costs at most the running stage. A stage can also be called alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import bpe, decontaminate, jobs, lines, quality, similar
from switchyard.session import cut_lineage, scratch_path
from switchyard.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length column brought up to date after texts were cut."""
    return docs.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                         else F.col(f"`{c}`") for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    counted = cut_lineage(quality.measure(docs))  # the counts are costly and read three times
    judged = quality.judge(counted, quality.fit(counted))
    return judged.where("kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the line runs of earlier documents; documents left without a word go."""
    cut = lines.remove_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _measured(cut.where(~emptied).select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of copies and near copies."""
    return similar.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of benchmark items; documents that are mostly such passages go."""
    return _measured(decontaminate.remove_items(docs, read_table(spark, folder, "benchmark")))


def bpe_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids and the text they decode to."""
    tokenizer = jobs.tokenizer_file()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding and decoding", bpe_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
