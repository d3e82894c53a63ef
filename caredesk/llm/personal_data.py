"""Detect PII by bootstrapped contextual extraction, using only DataFrame operations.

Strict rules match the seeds: email addresses, IP addresses, card numbers and phone numbers. Any
other token containing a digit or `@` is a candidate. The words around a seed or candidate are its
context patterns, such as `account no: _`, and the distinct (pattern, value) pairs form a graph.
Confidence is propagated through the graph for a few rounds: patterns are scored from their values,
and values from their trusted patterns. Every occurrence of a trusted value is reported as
`identifier`, which detects formats that no rule covers.

Patterns and values are only used in aggregations and salted joins, so a hot key present in a third
of all documents does not cause skew. Offsets are zero-based code point positions with an exclusive
end. Null text is treated as empty. Every input row produces an output row, even with a null or
duplicate id, and duplicates add no evidence. Extra columns are ignored, and empty input produces
empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    forall,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caredesk.operators.lookup import lookup_join
from caredesk.storage.scratch import materialize

LEARNED_KIND = "identifier"

# Regex for each PII kind. Lookbehinds and possessive quantifiers do not change the matches; they
# keep matching linear and avoid stack overflows on very long runs.
PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    LEARNED_KIND: r"(?<![\w.%+@/-])(?=[\w.%+@/-]*?[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9]",
}
PII_KINDS = list(PII_REGEXES)
SEED_KINDS = PII_KINDS[:-1]

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is `sum(confidence) / (count + doubt)` over its distinct values, so it
    needs several known values to become trusted. A value's confidence is `damping` times the
    probability that at least one of its trusted patterns is correct. Patterns and values are
    trusted once they reach `min_confidence`.
    """

    rounds: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0
    damping: float = 0.95


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each `(doc_id, text)` row with its PII `spans`.

    Spans are `(start, kind, end)` structs sorted by start, then kind. Seeds of different kinds may
    overlap. A learned span never overlaps a seed.
    """
    texts = docs.selectExpr(
        "doc_id", "text", "concat_ws(':', doc_id, xxhash64(text)) AS row_key"
    )
    mentions = materialize(_extract_mentions(texts))
    trusted_values = _bootstrap_trusted_values(mentions, config)
    candidates = mentions.where(col("kind") == LEARNED_KIND)
    learned = lookup_join(
        candidates, trusted_values, "value", spread_by=["row_key"], how="left_semi"
    )
    detected = mentions.where(col("kind") != LEARNED_KIND).unionByName(learned)
    sorted_spans = sort_array(collect_list(struct("start", "kind_no", "kind", "end")))
    spans = detected.groupBy("row_key").agg(
        transform(sorted_spans, lambda span: span.dropFields("kind_no")).alias("spans")
    )
    joined = lookup_join(texts, materialize(spans), "row_key", spread_by=[])
    return joined.select("doc_id", "text", coalesce("spans", array()).alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[kind]`, merging overlapping spans under the first span's kind.

    Starts and ends are sorted independently. A span begins a new merged interval if it starts at
    or after the preceding end in that order.
    """
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    text = coalesce(text, lit(""))

    def redact(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(inputs.chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            label = concat(lit("["), span.kind, lit("]"))
            starts_interval = span.start >= inputs.ends[index]
            return when(
                starts_interval,
                concat(slice_text(inputs.ends[index], span.start), label),
            )

        suffix = slice_text(array_max(inputs.ends), size(inputs.chars))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    precomputed = array(struct(split(text, "").alias("chars"), ends.alias("ends")))
    return when(size(spans) > 0, transform(precomputed, redact)[0]).otherwise(text)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return all seeds and the candidates that overlap no seed, with spans and `patterns`."""
    match_window = Window.partitionBy("row_key", "kind_no").orderBy("at")
    spans = (
        _find_regex_matches(texts)
        .repartition("row_key")
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .withColumn("start", col("end") - length("value"))
        .where(_is_valid(col("kind"), col("value")))
    )
    is_seed = col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("row_key")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        spans.withColumn("wanted", is_seed | ~overlaps_seed.eqNullSafe(True))
        .where("wanted")
        .select(
            "row_key", "kind_no", "kind", "start", "end", "before", "after", "value"
        )
        .withColumns(
            {"value": xxhash64(lower("value")), "patterns": _hash_context_patterns()}
        )
        .drop("before", "after")
    )


def _find_regex_matches(texts: DataFrame) -> DataFrame:
    """Return one row per PII regex match, with its surrounding context.

    `advance` is the distance from the end of the previous match to the end of this one.
    """
    matches = (
        regexp_extract_all("text", lit(regex), 0) for regex in PII_REGEXES.values()
    )
    splits = (
        when(col("kind_no") == kind_index, split("text", regex))
        for kind_index, regex in enumerate(PII_REGEXES.values())
    )
    return (
        texts.where(col("text").rlike("[0-9@]"))
        .select(
            "row_key", "text", posexplode(array(*matches)).alias("kind_no", "found")
        )
        .where("size(found) > 0")
        .select("row_key", "kind_no", "found", coalesce(*splits).alias("gaps"))
        .selectExpr(
            "row_key",
            "kind_no",
            f"""inline(transform(found, (value, at) -> named_struct(
                'at', at, 'value', value, 'advance', length(gaps[at]) + length(value),
                'before', right(gaps[at], {_CONTEXT_CHARS}),
                'after', left(gaps[at + 1], {_CONTEXT_CHARS}))))""",
        )
        .distinct()
        .withColumn("kind", lit(PII_KINDS)[col("kind_no")])
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "")
    weighted = transform(
        reversed_digits, lambda digit, i: digit.try_cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
    )
    return checksum % 10 == 0


def _hash_context_patterns() -> Column:
    """Hash three contexts: the previous word, the previous two words, and both adjacent words.

    Punctuation is preserved, and digit sequences are normalised to `0`.
    """
    before, after = (
        regexp_replace(lower(side), "[0-9]+", "0") for side in ("before", "after")
    )
    word, separator = r"[\p{L}0]++", r"[^\p{L}0]*+"
    prev_word = regexp_extract(before, rf"{word}{separator}\z", 0)
    prev_bigram = regexp_extract(before, rf"{word}{separator}{word}{separator}\z", 0)
    next_word = regexp_extract(after, rf"^{separator}{word}", 0)
    return array_compact(
        array(
            when(prev_word != "", xxhash64(prev_word)),
            when(prev_bigram != "", xxhash64(prev_bigram)),
            when((prev_word != "") & (next_word != ""), xxhash64(prev_word, next_word)),
        )
    )


def _bootstrap_trusted_values(
    mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `(value, confidence)` for the seeds and the values learned from their patterns."""
    edges = materialize(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
    )
    seeds = mentions.where(col("kind") != LEARNED_KIND).selectExpr(
        "value", "1D AS confidence"
    )
    trusted_values = materialize(seeds.distinct())
    is_trusted = col("confidence") >= config.min_confidence
    # Round so that the threshold comparison does not depend on summation order.
    pattern_confidence = F.round(F.sum("confidence") / (count("*") + config.doubt), 6)
    value_confidence = F.round(config.damping * (1 - product(1 - col("confidence"))), 6)
    for _ in range(config.rounds):
        evidence = lookup_join(edges, trusted_values, "value", spread_by=["pattern"])
        scored_patterns = evidence.groupBy("pattern").agg(
            pattern_confidence.alias("confidence")
        )
        trusted_patterns = materialize(scored_patterns.where(is_trusted))
        votes = lookup_join(
            edges, trusted_patterns, "pattern", spread_by=["value"], how="inner"
        )
        learned = (
            votes.groupBy("value")
            .agg(value_confidence.alias("confidence"))
            .where(is_trusted)
        )
        merged = (
            learned.union(trusted_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted_values = materialize(merged)
    return trusted_values
