"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Rules and cutoffs are selected on a training split of the labelled documents. The holdout split then
determines how far the cutoffs must be relaxed for each stratum (Angelopoulos et al., "Learn then
test", 2021). Everything is implemented with built-in DataFrame functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import (
    ROW_KEY,
    hint_shuffle_hash,
    bind,
    join_on_row_key,
    select_texts,
)
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rule name -> (numerator, denominator). A document fails a rule if the ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
}
# Candidate multipliers for relaxing the proposed cutoffs in each stratum.
RELAXATION_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_CUTOFF_STEPS = 200
_FOLDS = 3
# A cutoff must reject _BAD_PER_GOOD bad documents per good one rejected, plus _MIN_GAIN more.
_BAD_PER_GOOD, _MIN_GAIN = 10, 3


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return `BASE_COUNTS`, `base_failed`, `kept`, `stratum` and `failed_rules` for each row.

    The base rule rejects texts with fewer than `MIN_WORDS` words, including null and empty texts,
    or with over `MAX_REPEAT_PERCENT` of their words in repeated n-grams. Among good documents that
    pass it, the combined rejection rate of `RULES` is at most `max_false_rejection` in all strata
    simultaneously, at the given `confidence`. This assumes the labelled documents are a random
    sample. Strata with too few labels to certify the bound use only the base rule.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values and null ids are
    ignored, and a document with both labels counts as good. Null is a valid stratum. A ratio equal
    to its cutoff passes. Rows with null or duplicate ids are each evaluated on their own text.
    """
    return _compute_verdicts(
        docs, labels, stratum, max_false_rejection, confidence
    ).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Drop rows whose id and text `evaluate_quality` rejects, leaving the others unchanged."""
    verdicts = _compute_verdicts(docs, labels, stratum, max_false_rejection, confidence)
    rejected = materialize(verdicts.where("NOT kept").select(ROW_KEY))
    return join_on_row_key(docs, hint_shuffle_hash(rejected), "left_anti")


def compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace `text` with the count columns used by the base rule and `RULES`."""
    tokenized = texts.withColumns(
        {
            "words": F.array_remove(F.split("text", f"[{_WHITESPACE_CHARS}]"), ""),
            "lines": F.filter(
                F.split("text", "\n"),
                lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"),
            ),
            # Most characters are a-z or whitespace, so strip them before counting other classes.
            "rest": F.regexp_replace("text", rf"[a-z{_WHITESPACE_CHARS}]++", ""),
        }
    )

    def count_chars(pattern: str) -> Column:
        return F.length("rest") - F.length(F.regexp_replace("rest", f"{pattern}++", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(F.col("words"), _count_repeated_ngram_words),
        "n_stutters": bind(F.col("words"), _count_consecutive_repeats),
    }
    with_counts = tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return with_counts.drop("text", "words", "lines", "rest")


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Greedily select rules and cutoffs, scoring each on the documents that pass the earlier ones.

    Redundant rules are therefore left out and add no false rejections.
    """
    cutoffs = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        passing = labelled.where(F.size(_failed_rules(cutoffs, F.lit(1))) == 0)
        ranked = _candidate_cutoffs(passing, remaining_rules).sort(
            F.desc("gain"), F.desc("cutoff"), "rule"
        )
        if (best := ranked.first()) is None:
            break
        cutoffs[best.rule] = best.cutoff
    return cutoffs


def certify_cutoffs(
    good_docs: DataFrame,
    cutoffs: Mapping[str, float],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return the smallest certified `loosening` factor per `stratum` of good holdout documents.

    A factor is certified if an exact binomial test rejects the hypothesis that its false rejection
    rate exceeds `max_false_rejection`, i.e. its Clopper-Pearson bound is below that limit. The
    significance level is split evenly across strata (Bonferroni). Tests within a stratum are
    nested, so they form a fixed sequence from loose to strict and need no further correction.
    """
    rejections = [
        F.count_if(F.size(_failed_rules(cutoffs, F.lit(f))) > 0)
        for f in RELAXATION_FACTORS
    ]
    rejections_by_factor = F.map_from_arrays(
        F.lit(list(RELAXATION_FACTORS)), F.array(*rejections)
    )
    strata = materialize(
        good_docs.groupBy("stratum").agg(
            F.count("*").alias("n"), rejections_by_factor.alias("k")
        )
    )
    alpha = (1 - confidence) / max(strata.count(), 1)

    tests = strata.select("stratum", "n", F.explode("k").alias("loosening", "k"))
    tests = tests.where(F.col("k") < F.col("n") * max_false_rejection)
    certified = tests.where(
        binomial_cdf(F.col("k"), F.col("n"), max_false_rejection) <= alpha
    )
    return certified.groupBy("stratum").agg(F.min("loosening").alias("loosening"))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most `k` successes in `n` trials, summed in log space."""

    def make_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, successes: Column) -> Column:
        log_term = acc["term"] + F.log((n - successes + 1) / successes * (p / (1 - p)))
        log_max = F.greatest(log_term, acc["total"])
        log_diff = F.abs(log_term - acc["total"])
        return make_state(log_term, log_max + F.log1p(F.exp(-log_diff)))

    log_p_zero = n * F.log1p(F.lit(-p))
    success_counts = F.array_remove(F.sequence(F.lit(0), k.cast("int")), 0)
    return F.exp(
        F.aggregate(success_counts, make_state(log_p_zero, log_p_zero), add_term)[
            "total"
        ]
    )


def _compute_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | Column,
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
        )
    stratum = docs[stratum] if isinstance(stratum, str) else stratum
    counts = materialize(
        compute_text_counts(select_texts(docs, stratum.cast("string").alias("stratum")))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts = counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )

    labelled = materialize(_labelled(counts.where("NOT base_failed"), labels))
    is_holdout = F.pmod("text_hash", F.lit(_FOLDS)) > 0
    cutoffs = propose_cutoffs(labelled.where(~is_holdout))
    good_holdout = labelled.where(is_holdout & F.col("good"))
    certified = materialize(
        certify_cutoffs(good_holdout, cutoffs, max_false_rejection, confidence)
    )

    evaluated = skew_join(counts, certified, ["stratum"], "left", match_nulls=True)
    evaluated = evaluated.withColumn(
        "failed_rules", _failed_rules(cutoffs, F.col("loosening"))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        *ROW_KEY,
        *BASE_COUNTS,
        "base_failed",
        passes_rules.alias("kept"),
        "stratum",
        "failed_rules",
    )


def _labelled(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels and deduplicate by text and stratum, as copies are not independent samples."""
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    group_cols = [column for column in counts.columns if column != "doc_id"]
    return (
        counts.join(valid_labels, "doc_id")
        .groupBy(group_cols)
        .agg((F.max("quality") == 1).alias("good"))
    )


def _candidate_cutoffs(labelled: DataFrame, rules: list[str]) -> DataFrame:
    """Return each `rule` and `cutoff` with its `gain`; cutoffs are midpoints of observed ratios."""
    ratio_bins = F.array(*[F.ceil(_rule_ratio(rule) * _CUTOFF_STEPS) for rule in rules])
    rule_bins = F.explode(F.map_from_arrays(F.lit(rules), ratio_bins)).alias(
        "rule", "step"
    )
    gain = F.sum(F.when(F.col("good"), -_BAD_PER_GOOD).otherwise(1))
    gains = (
        labelled.select(rule_bins, "good")
        .groupBy("rule", "step")
        .agg(gain.alias("gain"))
    )
    rule_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    midpoint = (F.col("step") - 1 + F.lead("step").over(rule_window)) / (
        2 * _CUTOFF_STEPS
    )
    candidates = gains.withColumns(
        {"gain": F.sum("gain").over(rule_window), "cutoff": midpoint}
    )
    return candidates.where(F.col("gain") >= _MIN_GAIN).dropna()


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _failed_rules(cutoffs: Mapping[str, float], relaxation: Column) -> Column:
    failed = [
        F.when(_rule_ratio(rule) > cutoffs[rule] * relaxation, rule)
        for rule in sorted(cutoffs)
    ]
    return F.array_compact(F.array(*failed).cast("array<string>"))


def _count_consecutive_repeats(words: Column) -> Column:
    """Count words that are equal to the preceding word."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words covered by an n-gram that occurs more than once in the text."""
    ngram_starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(entries, i - 1)
            next_entry = F.get(entries, i + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def make_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("first")
        )

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = F.array_distinct(
        F.transform(ngram_starts, lambda start: F.xxhash64(get_ngram(start)))
    )
    sorted_ngrams = F.sort_array(F.transform(ngram_starts, make_ngram_entry))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(hashes) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )
