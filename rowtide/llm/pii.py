"""PII detection and redaction using regex rules and bootstrapped context patterns.

Rule matches act as seeds, and their surrounding words become context patterns. A pattern is trusted
if most of the values it extracts are known to be of one kind. Values extracted by trusted patterns
are added to the known set for the next pass (Riloff and Jones, "Learning dictionaries for
information extraction by multi-level bootstrapping", 1999). Implemented entirely with DataFrame
functions.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.corpus import (
    ROW_KEY,
    hint_shuffle_hash,
    bind,
    join_on_row_key,
    select_texts,
)
from rowtide.toolkit.keyed import join_on, latest_by
from rowtide.toolkit.scratch import materialize, materialize_all
from rowtide.toolkit.skew import skew_join

# Seed rules. The lookbehinds and possessive quantifiers do not change what matches; they keep the
# search linear and prevent stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Appended to the seed kind for spans inferred from value or context rather than matched by a rule.
INFERRED_SUFFIX = "_like"
MIN_IDENTIFIER_CHARS = 6

# Candidates that a context pattern may extract: segments joined by a separator (or by a space
# between digits) and containing at least one digit or @.
_PART, _SIGN = r"[\p{L}\p{N}_@]", r"[.+/-]"
_CANDIDATE = "candidate"
_CANDIDATE_PATTERN = (
    rf"(?<!{_PART})(?<!{_PART}{_SIGN})(?=(?:[\p{{L}}_]++|{_SIGN}(?={_PART}))*+[0-9@])"
    rf"{_PART}++(?:(?:{_SIGN}|(?<=[0-9])\x20(?=[0-9])){_PART}++)*+"
)
_CONTEXT_CHARS = 48
# The normal quantile for a one-sided 97.5% bound.
_Z_SCORE = 1.96


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    passes: int = 4,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, an array of (start, end, kind, confidence).

    Spans are sorted by position. Offsets are in code points, and ends are exclusive. Seed rules
    produce leftmost matches that do not overlap within a kind; matches that fail validation (IP
    octets up to 255, 13 to 19 card digits that pass Luhn, 9 to 15 phone digits) are dropped.
    `seeds` may supply additional known identifiers as `kind` and `value`. Inferred spans never
    overlap or replace a rule-based span.

    A pattern is trusted once the lower bound of its precision reaches `min_confidence`; `passes`
    limits semantic drift from the seeds. Ties between kinds resolve to the last alphabetically.
    Null and empty texts have no spans. Rows with null or duplicate ids each get the spans of their
    own text, and duplicates do not increase a pattern's support.
    """
    span = F.struct("start", "end", "kind", "confidence")
    spans_by_row = _find_spans(docs, seeds, min_confidence, passes).groupBy(ROW_KEY)
    spans_by_row = spans_by_row.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    joined = join_on(select_texts(docs).select(ROW_KEY), spans_by_row, ROW_KEY, "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    passes: int = 4,
    length_column: str | None = None,
) -> DataFrame:
    """Return `docs` with each `find_pii` span in `text` replaced by a tag such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. For redacted rows, `length_column` is
    set to the new character count. Rows without spans (including null texts) and all other columns
    are unchanged.
    """
    span_window = Window.partitionBy(ROW_KEY).orderBy("start", F.desc("end"), "kind")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _find_spans(docs, seeds, min_confidence, passes)
    spans = spans.withColumn("reach", F.coalesce(max_prev_end, F.lit(0)))
    redaction = F.when(
        F.col("start") >= F.col("reach"), F.struct("reach", "start", "kind")
    )
    edits = materialize(
        spans.groupBy(ROW_KEY).agg(
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
            F.max("end").alias("tail"),
        )
    )

    # UTF-32 is fixed-width, so slicing does not require scanning from the start of the text.
    def apply_redactions(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), slice_bytes), "UTF-32")

        def render_segment(redaction: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(redaction["kind"]))
            return F.concat(slice_text(redaction["reach"], redaction["start"]), tag)

        tail = slice_text(edits["tail"], F.length(docs["text"]))
        return F.concat_ws("", F.transform(edits["cuts"], render_segment), tail)

    redacted = bind(
        F.encode(F.make_valid_utf8(docs["text"]), "UTF-32"), apply_redactions
    )
    updates = {"text": redacted, length_column: F.length(redacted)}

    def update_column(name: str) -> Column:
        original = docs["`" + name.replace("`", "``") + "`"]
        updated = F.when(edits["tail"].isNull(), original).otherwise(updates.get(name))
        return updated.alias(name) if name in updates else original

    return join_on_row_key(docs, hint_shuffle_hash(edits), "left").select(
        *map(update_column, docs.columns)
    )


def bootstrap(
    edges: DataFrame, lexicon: DataFrame, min_confidence: float, passes: int
) -> DataFrame:
    """Expand a (value, kind, confidence) `lexicon` using distinct (pattern, value) `edges`."""
    edges, lexicon = materialize_all(edges, lexicon)
    pattern_counts = materialize(
        edges.groupBy("pattern").agg(F.count("*").alias("extracted"))
    )
    for _ in range(passes):
        support = skew_join(edges, lexicon, ["value"]).groupBy("pattern", "kind")
        # Decimal sums are order-independent, so patterns at the threshold score deterministically.
        support = support.agg(
            F.sum(F.col("confidence").cast("decimal(9,6)")).alias("support")
        )
        precision = _wilson_lower_bound(
            F.col("support").cast("double"), F.col("extracted")
        )
        patterns = support.join(pattern_counts, "pattern").withColumn(
            "confidence", precision
        )
        trusted_patterns = materialize(
            patterns.where(F.col("confidence") >= min_confidence)
        )
        if trusted_patterns.isEmpty():
            break
        candidates = skew_join(edges, trusted_patterns, ["pattern"]).select(
            lexicon.columns
        )
        best_candidates = latest_by(candidates, ["value"], "confidence", "kind")
        new_entries = materialize(best_candidates.join(lexicon, "value", "left_anti"))
        if new_entries.isEmpty():
            break
        lexicon = lexicon.unionByName(new_entries)
    return lexicon


def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, min_confidence: float, passes: int
) -> DataFrame:
    mentions = materialize(_find_mentions(docs))
    rule_matches = mentions.where(F.col("kind") != _CANDIDATE).withColumn(
        "confidence", F.lit(1.0)
    )
    all_seeds = rule_matches.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("value", "kind").dropna())
    lexicon = all_seeds.groupBy("value").agg(
        F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    lexicon = bootstrap(edges, lexicon, min_confidence, passes)

    candidates = mentions.where(F.col("kind") == _CANDIDATE).drop("kind")
    inferred = skew_join(candidates, lexicon, ["value"])
    inferred = inferred.withColumn("kind", F.concat("kind", F.lit(INFERRED_SUFFIX)))
    return rule_matches.unionByName(inferred).drop("value", "patterns")


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seed matches and candidates, with their offsets and context patterns.

    Candidates that overlap a valid seed match are excluded.
    """
    matches = _extract_matches(select_texts(docs)).repartition(*ROW_KEY).distinct()
    kind_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(kind_window).cast("int")
    spans = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )

    is_seed = F.col("kind") != _CANDIDATE
    row_window = Window.partitionBy(ROW_KEY)
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    valid = spans.where(_is_valid(F.col("kind"), F.col("value")))
    mentions = valid.withColumn("hidden", overlaps.eqNullSafe(True) & ~is_seed).where(
        "NOT hidden"
    )
    return mentions.select(
        *ROW_KEY, "kind", "start", "end", "value", _context_patterns().alias("patterns")
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Extract regex matches with their surrounding context.

    `number` is the match's index within its kind; `gap` is its distance from the previous match.
    """

    def find_matches(kind: str, pattern: str) -> Column:
        def add_context(values: Column) -> Column:
            def build_structs(gaps: Column) -> Column:
                return F.transform(
                    values,
                    lambda value, index: F.struct(
                        F.lit(kind).alias("kind"),
                        index.alias("number"),
                        value.alias("value"),
                        F.length(gaps[index]).alias("gap"),
                        F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                        F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                    ),
                )

            return bind(
                F.when(F.size(values) > 0, F.split("text", pattern)), build_structs
            )

        return bind(F.regexp_extract_all("text", F.lit(pattern), 0), add_context)

    patterns = SEED_PATTERNS | {_CANDIDATE: _CANDIDATE_PATTERN}
    matches = F.concat(
        *[find_matches(kind, pattern) for kind, pattern in patterns.items()]
    )
    return texts.where(F.col("text").rlike("[0-9@]")).select(
        *ROW_KEY, F.inline(matches)
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    return (
        F.when(
            kind == "ip", F.forall(octets, lambda octet: octet.try_cast("int") <= 255)
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == _CANDIDATE, F.length(value) >= MIN_IDENTIFIER_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _context_patterns() -> Column:
    """Build a mention's context patterns: 1 to 3 words before, 1 on each side, or 2 after."""

    def extract_words(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}]++"), 0)

    def build_pattern(n_before: int, n_after: int) -> Column:
        left = [
            F.try_element_at(extract_words("before"), F.lit(-n))
            for n in range(n_before, 0, -1)
        ]
        right = [F.get(extract_words("after"), n) for n in range(n_after)]
        return F.concat(
            *[F.concat(word, F.lit(" ")) for word in (*left, F.lit("_"), *right)]
        )

    context_sizes = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
    return F.array_compact(F.array(*[build_pattern(*sizes) for sizes in context_sizes]))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Compute the Wilson score lower bound, so rare patterns are not trusted by chance."""
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
