"""Quality rules for texts: fixed limits, then robust multivariate outliers per language and source.

A document's counts become a short vector of transformed statistics. For each language and source
the centre and covariance of these vectors are estimated by minimum covariance determinant: start
from medians, then again and again keep the three quarters of the documents that lie nearest and
estimate from those. Documents at a Mahalanobis distance beyond a chi-square limit are rejected.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.frames import without
from switchyard.operators.dims import BROADCAST_ROW_LIMIT, bounded_broadcast
from switchyard.session import cut_lineage

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _pairs(values: Column, step: int) -> Column:
    """Each hash joined with the one ``step`` further on (the last ones stand alone)."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), lambda a, b: F.xxhash64(a, b)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    as_next = lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    places = _let(ordered, lambda s: _let(as_next(s), lambda same: F.filter(
        F.zip_with(s, F.zip_with(same, F.concat(F.array(F.lit(False)), F.slice(same, 1, F.size(same) - 1)),
                                 lambda a, b: a | b), lambda row, twice: F.when(twice, row["i"])),
        lambda i: i.isNotNull())))
    gaps = _let(F.sort_array(places), lambda p: F.zip_with(
        p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(_WINDOW), F.coalesce(b - a, F.lit(_WINDOW)))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of its whole texts and ``base_failed``.

    ``n_words``: runs without white space; ``word_chars``: code points in them; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in windows of eight found twice or more in the text.
    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows. A null text
    has no words. Columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = without(docs, [*COUNTS, "base_failed", "_words", "_windows"])
    out = out.withColumn("_words", F.array_remove(F.split(body, _SPACE), ""))
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    out = out.withColumn("_windows", F.when(F.size("_words") > _WINDOW, F.slice(
        _pairs(_pairs(_pairs(hashes, 1), 2), 4), 1, F.greatest(F.size("_words") - _WINDOW + 1, F.lit(0)))))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (out.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", F.when(
                F.size("_windows") > F.size(F.array_distinct("_windows")), _repeated_words(F.col("_windows")))
                .otherwise(F.lit(0)).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .drop("_words", "_windows"))


# The statistics compared, each with the least spread that counts as variation.
def _vector() -> list[tuple[Column, float]]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [(F.log(words), 0.3),
            (F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), 0.05),
            (F.sqrt(F.col("n_symbols") / words), 0.05),
            (F.sqrt(F.col("n_repeat_words") / words), 0.15)]


_SIZE = 4
_X = [f"_x{k}" for k in range(_SIZE)]


def chi_square(share: float, degrees: int = _SIZE) -> float:
    """The value below which ``share`` of a chi-square distribution lies (Wilson and Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(share) * spread ** 0.5) ** 3


def _factored(groups: DataFrame) -> DataFrame:
    """Centres and covariances (``_m``, ``_c`` columns) to centres and the covariances' Cholesky
    factors (``_l`` columns), column by column."""
    for k in range(_SIZE):
        for i in range(k, _SIZE):
            rest = F.col(f"_c{i}{k}") if i > k else F.col(f"_c{k}{k}")
            for j in range(k):
                rest = rest - F.col(f"_l{i}{j}") * F.col(f"_l{k}{j}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == k else rest / F.col(f"_l{k}{k}")
            groups = groups.withColumn(f"_l{i}{k}", value)
    return groups


def _distance(df: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance ``_d`` of each vector from its group's centre."""
    for i in range(_SIZE):
        value = F.col(_X[i]) - F.col(f"_m{i}")
        for j in range(i):
            value = value - F.col(f"_l{i}{j}") * F.col(f"_y{j}")
        df = df.withColumn(f"_y{i}", value / F.col(f"_l{i}{i}"))
    return df.withColumn("_d", sum(F.col(f"_y{i}") ** 2 for i in range(_SIZE)))


def fit(measured: DataFrame, by: tuple[str, str] = ("lang", "source"), least: int = 100,
        rounds: int = 3) -> DataFrame:
    """Centre and covariance factor for every (language, source) in ``measured``.

    Only documents that pass the fixed limits count. A source with fewer than ``least`` of them in
    a language shares the estimate of the language's small sources, or of all small groups if
    those are few too. Null languages and sources are groups like any other. ``measured`` is read
    twice; every later round reads a checkpoint of the vectors."""
    lang, source = (F.col(c).cast("string") for c in by)
    rows = measured.where(~F.col("base_failed")).select(
        F.to_json(F.struct(lang.alias("l"), source.alias("s"))).alias("_group"),
        F.coalesce(lang, F.lit("")).alias("_lang"),
        *[x.alias(name) for (x, _), name in zip(_vector(), _X)])
    rows = cut_lineage(rows)
    counts = rows.groupBy("_group", "_lang").count()
    small = F.col("count") < least
    of_lang = counts.where(small).groupBy("_lang").agg(F.sum("count").alias("_rest"))
    pools = cut_lineage(counts.join(of_lang, "_lang", "left").select("_group", F.when(~small, F.col("_group"))
                        .when(F.col("_rest") >= least, F.concat(F.lit("lang "), "_lang"))
                        .otherwise(F.lit("all")).alias("_pool")))
    few = pools.count() <= BROADCAST_ROW_LIMIT
    beside = lambda rows, table: rows.join(F.broadcast(table) if few else table, "_pool")
    rows = rows.join(F.broadcast(pools) if few else pools, "_group").select("_pool", *_X)

    middle = rows.groupBy("_pool").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"_m{k}") for k, x in enumerate(_X)])
    spread = (beside(rows, middle).groupBy("_pool")
              .agg(*[F.first(f"_m{k}").alias(f"_m{k}") for k in range(_SIZE)],
                   *[(F.percentile_approx(F.abs(F.col(x) - F.col(f"_m{k}")), 0.5, 1000) * 1.4826).alias(f"_s{k}")
                     for k, x in enumerate(_X)]))
    floors = [floor for _, floor in _vector()]
    groups = spread.select("_pool", *[f"_m{k}" for k in range(_SIZE)], *[
        (F.greatest(F.col(f"_s{k}"), F.lit(floors[k])) ** 2 if i == k else F.lit(0.0)).alias(f"_c{i}{k}")
        for k in range(_SIZE) for i in range(k, _SIZE)])
    for _ in range(rounds):
        groups = cut_lineage(_factored(groups))
        placed = _distance(beside(rows, groups)).select("_pool", "_d", *_X)
        near = placed.groupBy("_pool").agg(F.percentile_approx("_d", 0.75, 1000).alias("_near"))
        inner = beside(placed, near).where("_d <= _near")
        groups = inner.groupBy("_pool").agg(
            *[F.avg(x).alias(f"_m{k}") for k, x in enumerate(_X)],
            *[(F.covar_pop(_X[i], _X[k]) + (floors[k] ** 2 if i == k else 0.0)).alias(f"_c{i}{k}")
              for k in range(_SIZE) for i in range(k, _SIZE)])
    groups = cut_lineage(_factored(groups))
    # The nearest documents vary less than all do: scale so that the median distance is as expected.
    scale = (_distance(beside(rows, groups)).groupBy("_pool")
             .agg((F.percentile_approx("_d", 0.5, 1000) / chi_square(0.5)).alias("_scale")))
    return cut_lineage(pools.join(groups, "_pool").join(scale, "_pool").drop("_pool"))


def judge(measured: DataFrame, groups: DataFrame, by: tuple[str, str] = ("lang", "source"),
          share: float = 0.99999) -> DataFrame:
    """``measured`` with ``kept``: false beyond the fixed limits, or farther from the centre of the
    document's language and source than ``share`` of a normal distribution lies."""
    lang, source = (F.col(c).cast("string") for c in by)
    placed = measured.withColumn("_group", F.to_json(F.struct(lang.alias("l"), source.alias("s"))))
    for (x, _), name in zip(_vector(), _X):
        placed = placed.withColumn(name, x)
    placed = _distance(placed.join(bounded_broadcast(groups), "_group", "left"))
    outlying = F.coalesce(F.col("_d") > chi_square(share) * F.greatest(F.col("_scale"), F.lit(1.0)), F.lit(False))
    return placed.select(*[F.col(f"`{c}`") for c in measured.columns if c != "kept"],
                         (~F.col("base_failed") & ~outlying).alias("kept"))
