"""Rule-based license detection, using only built-in DataFrame functions.

A single-pass keyword prefilter selects the rules whose keywords all appear in the text. Those rules run
over words prefixed with their index (" 7:mit 8:license"), so each match includes its own position.
Overlaps are then resolved on the narrow detection rows; the text itself is never shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.license_rules import MENTION, NAME, RULES, VERSION, WORDING, Rule
from cuadra.llm.lookups import text_hash
from cuadra.llm.words import split_words, text_or_empty

CONFIDENCE_BY_PRIORITY = {MENTION: 0.5, NAME: 0.8, VERSION: 0.95, WORDING: 0.99}

_RULE_SCHEMA = "struct<rule: int, label: string, priority: int, confidence: double, gate: array<array<string>>, regex: string>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `n_words`, `detections`, `labels` and `score` for each text, keyed by `doc_id` and `text_hash`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each detection holds
    its zero-based `first` and `last` word positions, its `rule` index, its `label` and a `suppressed` flag.
    A detection is suppressed if it is nested in another or overlaps a higher-priority neighbour. Identical
    spans are resolved by priority, then by rule order. `labels` holds the sorted labels of the unsuppressed
    detections, and `score` is their highest confidence, or 0 if there are none.

    Duplicate rows count once, and a null `doc_id` is treated like any other ID.
    """
    detections = (
        _match_rules(documents, rules).distinct().repartition("doc_id", "text_hash")
    )
    text_window = Window.partitionBy("doc_id", "text_hash")
    span_window = text_window.orderBy(
        "first", F.desc("last"), F.desc("priority"), "rule"
    )
    max_previous_end = F.max("last").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_nesting = detections.withColumn(
        "is_inside", F.coalesce(max_previous_end >= F.col("last"), F.lit(False))
    )

    neighbour_window = Window.partitionBy("doc_id", "text_hash", "is_inside").orderBy(
        "first"
    )
    prev_span, next_span = (
        F.lag(F.struct("first", "last", "priority"), offset).over(neighbour_window)
        for offset in (1, -1)
    )
    overlaps_higher_priority = (
        (prev_span["last"] >= F.col("first"))
        & (prev_span["priority"] > F.col("priority"))
    ) | (
        (next_span["first"] <= F.col("last"))
        & (next_span["priority"] > F.col("priority"))
    )
    resolved = with_nesting.withColumn(
        "suppressed",
        F.col("is_inside") | F.coalesce(overlaps_higher_priority, F.lit(False)),
    )

    is_labelled = F.isnotnull("label")
    is_retained = is_labelled & ~F.col("suppressed")
    detection = F.struct("first", "last", "rule", "label", "suppressed")
    return resolved.groupBy("doc_id", "text_hash", "n_words").agg(
        F.sort_array(F.collect_list(F.when(is_labelled, detection))).alias(
            "detections"
        ),
        F.sort_array(F.collect_set(F.when(is_retained, F.col("label")))).alias(
            "labels"
        ),
        F.coalesce(F.max(F.when(is_retained, F.col("confidence"))), F.lit(0.0)).alias(
            "score"
        ),
    )


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or a single row with null match fields for a text with no matches."""
    compiled_rules = [_compile_rule(index, rule) for index, rule in enumerate(rules)]
    keywords = sorted(
        {
            word
            for rule in compiled_rules
            for alternatives in rule["gate"]
            for word in alternatives
        }
    )
    texts = documents.select(
        "doc_id", text_hash(), split_words(text_or_empty()).alias("words")
    )
    texts = texts.withColumn(
        "keywords",
        F.array_intersect("words", _nested_literal(keywords, "array<string>")),
    )

    def has_required_keywords(rule: Column) -> Column:
        return F.forall(
            rule["gate"],
            lambda alternatives: F.arrays_overlap(alternatives, "keywords"),
        )

    candidate_rules = F.filter(
        _nested_literal(compiled_rules, f"array<{_RULE_SCHEMA}>"), has_required_keywords
    )
    with_rules = texts.withColumn(
        "rules", F.when(F.size("keywords") > 0, candidate_rules)
    )
    indexed_text = F.array_join(
        F.transform("words", lambda word, i: F.concat(F.lit(" "), i, F.lit(":"), word)),
        "",
    )
    with_rules = with_rules.withColumn(
        "numbered", F.when(F.size("rules") > 0, indexed_text)
    )

    def find_matches(rule: Column) -> Column:
        def build_detection(match: Column) -> Column:
            first = F.ltrim(F.substring_index(match, ":", 1)).cast("int")
            last = F.substring_index(F.substring_index(match, " ", -1), ":", 1).cast(
                "int"
            )
            fields = (
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            )
            return F.struct(first.alias("first"), last.alias("last"), *fields)

        return F.transform(
            F.regexp_extract_all("numbered", rule["regex"], 0), build_detection
        )

    matches = F.when(
        F.isnotnull("numbered"), F.flatten(F.transform("rules", find_matches))
    ).alias("found")
    with_matches = with_rules.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), matches
    )
    return with_matches.select(
        "doc_id", "text_hash", "n_words", F.inline_outer("found")
    )


def _compile_rule(index: int, rule: Rule) -> dict:
    indexed_pattern = rule.pattern.replace(" ", "(?: [0-9]++:)").replace("#", "[^ ]++")
    return {
        "rule": index,
        "label": rule.label,
        "priority": rule.priority,
        "confidence": CONFIDENCE_BY_PRIORITY.get(rule.priority, 1.0),
        "gate": [alternatives.split("|") for alternatives in rule.keywords.split()],
        "regex": f" [0-9]++:(?:{indexed_pattern})(?![^ ])",
    }


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer constant-folds so it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
