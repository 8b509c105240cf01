"""Collocation mining: find phrases far more frequent than expected if their parts were independent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)

from reelcart.llm.frequent_phrases import frequent_phrases
from reelcart.operators.joins import join_dimension
from reelcart.operators.ordered import with_row_number
from reelcart.workspace import materialize

# Score of a phrase that occurs exactly as often as expected by chance.
CHANCE_SCORE = 1000

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), frequent AS (
    SELECT lang, words[first:first + size - 1] AS gram, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM pieces), range(1, 6) sizes(size)
    WHERE first + size - 1 <= len(words) GROUP BY ALL HAVING f >= 100
), nested AS (
    SELECT lang, gram[first:last] AS gram, max(f) AS f
    FROM frequent, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first < last AND last <= len(gram) AND last - first + 1 < len(gram) GROUP BY ALL
), scored AS (
    SELECT lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l,
        tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (FROM frequent ANTI JOIN nested USING (lang, gram, f)) whole
    JOIN range(1, 5) cuts(k) ON k < len(whole.gram)
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN frequent head USING (lang) JOIN frequent tail USING (lang)
    WHERE head.gram = whole.gram[:k] AND tail.gram = whole.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def mine_collocations(
    docs: DataFrame,
    *,
    group: str = "lang",
    top: int = 2000,
    nested_percent: int = 100,
    **phrase_options: int | str,
) -> DataFrame:
    """Return the ``top`` rows of :func:`score_phrases` per group, with a 1-based ``rank``.

    Ties are broken by count, then by phrase in byte order. ``phrase_options`` are passed to
    ``frequent_phrases``, whose semantics apply: null text is treated as empty, a null group becomes
    ``und``, duplicate rows are counted, long texts are not truncated, and other columns are
    ignored. The result is empty if the input has no frequent phrases.
    """
    scored = score_phrases(
        frequent_phrases(docs, group=group, **phrase_options), nested_percent
    )
    order = [desc("score"), desc("a"), "phrase"]
    ranked = with_row_number(scored, "rank", order, ["group"]).filter(col("rank") < top)
    rank = (col("rank") + 1).alias("rank")
    return ranked.select(col("group").alias(group), rank, *scored.columns[1:])


def score_phrases(counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in the output of ``frequent_phrases``.

    For a phrase that occurs ``a`` times in ``n`` words, split into two parts that occur ``l`` and
    ``r`` times, ``score`` is ``floor(1000 a n / (l r))`` in exact arithmetic. The lowest-scoring
    split is used, with ties going to the first.

    A phrase is dropped if a longer one accounts for at least ``nested_percent`` of its occurrences.
    """
    counts = materialize(counts)
    phrases = counts.filter(col("n_words") > 1).withColumnRenamed("count", "a")
    splits = _drop_nested_phrases(phrases, nested_percent).withColumn(
        "k", explode(sequence(lit(1), col("n_words") - 1))
    )
    parts = {"l": _slice_words(col("k")), "r": _slice_words(col("k") - col("n_words"))}
    for count_col, part in parts.items():
        part_counts = counts.select("group", "phrase", "count").toDF(
            "group", "part", count_col
        )
        splits = join_dimension(
            splits.withColumn("part", part), part_counts, ["group", "part"]
        )
    totals = counts.filter(col("n_words") == 0).select("group", col("count").alias("n"))

    a, n, left, right = (col(name).cast("decimal(19,0)") for name in "anlr")
    score = call_function("div", a * n * CHANCE_SCORE, left * right).alias("score")
    return (
        join_dimension(splits, totals, "group")
        .groupBy("group", "phrase", "a", "n")
        .agg(F.min(struct(score, "k", "l", "r")).alias("cut"))
        .select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _slice_words(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` if it is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases with at least ``nested_percent`` of their occurrences inside a longer phrase.

    Only one-word extensions are checked, since no longer extension can be more frequent.
    """
    subphrase_length = col("n_words") - 1
    subphrase = explode(
        array(_slice_words(subphrase_length), _slice_words(-subphrase_length))
    )
    extension_counts = (
        phrases.filter(subphrase_length > 1)
        .select("group", subphrase.alias("phrase"), "a")
        .groupBy("group", "phrase")
        .agg(F.max("a").alias("inside"))
    )
    is_nested = 100 * col("inside") >= nested_percent * col("a")
    joined_df = phrases.join(extension_counts, ["group", "phrase"], "left")
    return joined_df.filter(isnull("inside") | ~is_nested).drop("inside")
