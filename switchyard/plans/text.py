"""Word counts over document text: batch counts, counts with a line total observed in the
same pass, and running counts per occurrence.

Lines are the pieces of a text split on ``\\n``; each line is lower-cased and split on single
spaces, and empty tokens are dropped. Counting is a grouped aggregate with partial
aggregation, so a very common word costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.sequences import expand_counts
from switchyard.sources.files import write_delimited
from switchyard.sources.tables import read_table


def lines_of(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per line of every text (a null text has no lines)."""
    return documents.select(F.explode(F.split(F.col(text), "\n", -1)).alias("line"))


def words_of(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Lower-cased tokens of each line split on single spaces. Empty tokens are dropped;
    with ``keep_empty`` leading and inner empty tokens are kept and only trailing ones
    dropped, as a plain split on a space does in the JVM."""
    line = F.lower(F.col("line"))
    if keep_empty:
        return lines.select(F.explode(F.split(F.regexp_replace(line, " +$", ""), " ", -1))
                            .alias("word"))
    words = lines.select(F.explode(F.split(line, " ", -1)).alias("word"))
    return words.where(F.col("word") != "")


def count_words(lines: DataFrame) -> DataFrame:
    return words_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all document lines."""
    return count_words(lines_of(read_table(spark, folder, "documents")))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Store the counts as ``word,n`` delimited text."""
    write_delimited(counts.select("word", "n"), path)


def word_count_with_lines(documents: DataFrame) -> tuple[DataFrame, Observation]:
    """Word counts plus an observation that holds the number of lines read, filled by the
    same pass that computes the counts (read it after the first action)."""
    observation = Observation("lines")
    lines = lines_of(documents).observe(observation, F.count(F.lit(1)).alias("lines"))
    return count_words(lines), observation


def word_count_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts whose pass also measures the input line count (as a job metric)."""
    counts, _ = word_count_with_lines(read_table(spark, folder, "documents"))
    return counts


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with the word's count so far: a word seen k times gives
    n = 1..k."""
    counts = count_words(lines_of(read_table(spark, folder, "documents")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return expand_counts(counts, ["word"], "n", partitions=partitions).select("word", "n")
