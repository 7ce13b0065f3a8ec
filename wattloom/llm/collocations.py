"""Collocation mining: find phrases that occur unusually often relative to the frequencies of their parts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import get_shuffle_partitions, sanitize_text
from wattloom.llm.language_id import UNDETERMINED
from wattloom.llm.phrase_counts import count_phrases
from wattloom.operators.joins import join_skewed
from wattloom.operators.selection import top_n_per_group
from wattloom.workspace import materialize

# Scores are fixed-point integers in millionths.
_SCALE = 1_000_000

_BUCKETS_PER_MERGE = 32


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for selecting candidate phrases.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is discarded as a fragment if
    a longer candidate that contains it accounts for at least ``fragment_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50


def mine_collocations(
    documents: DataFrame,
    settings: MiningSettings = MiningSettings(),
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Score non-fragment candidates per language: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase count and ``n`` is the language's total word count, both from ``count_phrases``. Splitting the
    phrase in two gives left and right parts with counts ``l`` and ``r``, and the score is the exact floor of
    ``a * a / (l * r)`` in millionths. The lowest-scoring split is used, with ties going to the earliest.
    ``left_extensions`` and ``right_extensions`` count the candidates that extend the phrase by one word on that side.

    A null language is treated as 'und' and a null text as empty. Texts are never truncated, and duplicate rows are
    counted each time. Other columns are ignored, and an empty input returns an empty DataFrame.
    """
    language = F.coalesce(
        F.make_valid_utf8(F.col(lang).cast("string")), F.lit(UNDETERMINED)
    )
    texts = documents.select(language.alias("lang"), sanitize_text(text).alias("text"))
    return score_phrases(
        materialize(count_phrases(texts, settings.max_words, settings.min_count)),
        settings,
    )


def score_phrases(counts: DataFrame, settings: MiningSettings) -> DataFrame:
    """Compute the ``mine_collocations`` result from materialized ``count_phrases`` output.

    A subphrase is at least as frequent as any phrase that contains it, so ``counts`` includes every subphrase needed.
    """
    phrases = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    candidates = phrases.filter("size(words) > 1")
    enriched = candidates.join(
        _aggregate_superphrases(candidates, settings.max_words),
        ["lang", "phrase"],
        "left",
    )
    non_fragments = enriched.filter(
        f"(100 * cast(around as decimal(19)) >= {settings.fragment_percent}BD * a) is not true"
    )
    extension_cols = ["left_extensions", "right_extensions"]

    def add_subphrase_count(
        df: DataFrame, subphrase: Column, output_col: str
    ) -> DataFrame:
        subphrase_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(output_col)
        )
        return join_skewed(
            df.withColumn("part", subphrase), subphrase_counts, ["lang", "part"]
        ).drop("part")

    splits = non_fragments.fillna(0, extension_cols).withColumn(
        "k", F.explode(F.expr("sequence(1, size(words) - 1)"))
    )
    splits = add_subphrase_count(splits, F.expr("substring_index(phrase, ' ', k)"), "l")
    splits = add_subphrase_count(
        splits, F.expr("substring_index(phrase, ' ', k - size(words))"), "r"
    )
    score = F.expr(
        f"(cast(a as decimal(19)) * a * {_SCALE}) div (cast(l as decimal(19)) * r)"
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a", *extension_cols).agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )

    word_totals = materialize(
        counts.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    )
    scored = join_skewed(min_scores, word_totals, ["lang"])
    return scored.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", *extension_cols
    )


def _aggregate_superphrases(candidates: DataFrame, max_words: int) -> DataFrame:
    """For each subphrase, return the highest count of any superphrase (``around``) and count one-word extensions."""
    starts = candidates.withColumn(
        "start", F.explode(F.lit(list(range(1, max_words + 1))))
    )
    spans = starts.withColumn("length", F.explode(F.lit(list(range(1, max_words + 1)))))
    subphrases = spans.filter(
        "length between 2 and size(words) - 1 and start + length - 1 <= size(words)"
    )
    return subphrases.groupBy(
        "lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase")
    ).agg(
        F.max("a").alias("around"),
        F.count_if(F.expr("length = size(words) - 1 and start = 2")).alias(
            "left_extensions"
        ),
        F.count_if(F.expr("length = size(words) - 1 and start = 1")).alias(
            "right_extensions"
        ),
    )


def get_top_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` collocations per language with a 1-based ``rank``, by score, count, then UTF-8 byte order.

    Each language is first ranked within many hash buckets, and each later round merges the top rows of several buckets.
    In those rounds no task ranks more than a fixed multiple of ``n`` rows per language, regardless of cluster size.
    """
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    candidates = collocations
    n_buckets = get_shuffle_partitions(collocations)
    while n_buckets > 1:
        bucketed = candidates.withColumn(
            "lane", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        candidates = top_n_per_group(
            bucketed, ["lang", "lane"], order_by, n, "rank"
        ).drop("lane", "rank")
        n_buckets = -(-n_buckets // _BUCKETS_PER_MERGE)
    ranked = top_n_per_group(candidates, ["lang"], order_by, n, "rank")
    return ranked.select(
        "lang", F.col("rank").cast("long"), *collocations.drop("lang").columns
    )
