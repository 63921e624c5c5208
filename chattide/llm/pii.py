"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Candidate generators produce many overlapping spans. The model scores each from its format and
context, and a per-kind threshold, calibrated on held-out labels, selects the spans to redact. The
trees are compiled to a SQL expression, so a corpus is processed in one scan without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.llm.columns import between, code_points, let, running
from chattide.llm.pii_candidates import KINDS, find_candidate_spans
from chattide.workspace import materialize

_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiDetector:
    """A SQL expression mapping the `features` array to a score in 0..1, and per-kind thresholds."""

    score_sql: str
    thresholds: Mapping[str, float]


def fit_detector(
    labelled: DataFrame,
    max_texts: int = 50_000,
    miss_cost: float = 2.0,
    num_trees: int = 12,
    max_depth: int = 7,
) -> PiiDetector:
    """Train a detector on at most `max_texts` rows of `text` with labelled PII `spans`.

    A candidate is positive if it matches a labelled span (`kind`, `start`, `stop`) or passes format
    validation. A third of the texts is held out to select each kind's minimum-cost threshold, where
    a false negative costs `miss_cost` times as much as a false positive.
    """
    sanitized = labelled.select(_sanitize_text(), "spans")
    sampled = materialize(
        sanitized.orderBy(F.xxhash64("text"), "text").limit(max_texts)
    )
    match_condition = "s.kind = kind AND s.start = start AND s.stop = stop"
    examples = materialize(
        sampled.select("*", F.inline(find_candidate_spans(F.col("text")))).selectExpr(
            "kind",
            "features",
            f"double(proven OR exists(spans, s -> {match_condition}) IS TRUE) AS label",
            f"pmod(hash(text), {_HOLDOUT_MODULUS}) = 0 AS held_out",
        )
    )
    training = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("features")
    )
    if training.isEmpty():
        raise ValueError("The labelled texts hold no candidates to learn from.")
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, seed=0
    )
    score_sql = _compile_to_sql(classifier.fit(training))
    scored = examples.filter("held_out").withColumn(
        "score", F.round(F.expr(score_sql), 3)
    )
    score_counts = scored.groupBy("kind", "score", "label").count().collect()
    thresholds = {
        kind: find_min_cost_threshold(
            [row[1:] for row in score_counts if row.kind == kind], miss_cost
        )
        for kind in KINDS
    }
    return PiiDetector(score_sql, thresholds)


def find_min_cost_threshold(
    score_counts: list[tuple[float, float, int]], miss_cost: float
) -> float:
    """Return the minimum-cost threshold for (score, label, count), breaking ties toward 0.5."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        errors = [
            (label, n)
            for score, label, n in score_counts
            if (score >= threshold) != label
        ]
        return sum(n * (miss_cost if label else 1) for label, n in errors), abs(
            threshold - 0.5
        )

    scores = sorted({0.0, 1.0, *(score for score, _, _ in score_counts)})
    return min(
        [0.5, *((low + high) / 2 for low, high in pairwise(scores))], key=compute_cost
    )


def _compile_to_sql(model: GBTClassificationModel) -> str:
    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines)
        if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            return f"if(features[{split[1]}] <= {split[2]}D, {compile_node(lines)}, {compile_node(lines)})"
        return f"{line.split()[-1]}D"

    terms = [
        f"{weight}D * {compile_node(iter(re.findall('If .*|Predict: .*', tree.toDebugString)))}"
        for weight, tree in zip(model.treeWeights, model.trees)
    ]
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def redact_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's `doc_id`, PII `spans` sorted by position, and `redacted` text.

    A span has a `kind`, a `score`, and zero-based code point offsets [`start`, `stop`). It is
    `proven` if it is a well-formed email address, an IPv4 address, a number of 13 to 19 digits that
    passes the Luhn check, or an international phone number. These spans are always kept; other
    spans selected by the model are kept unless nested in another span. Each group of overlapping
    spans is replaced with a placeholder for the first span's kind, such as `[EMAIL]`. Null text is
    treated as empty.
    """
    thresholds = F.create_map(
        *(F.lit(part) for entry in detector.thresholds.items() for part in entry)
    )
    scores = F.expr(f"transform(proposed.features, features -> {detector.score_sql})")

    def select_span(span: Column, score: Column) -> Column:
        sort_key = F.struct(span.start, -span.stop, ~span.proven, -score)
        scored_span = span.withField("score", score).dropFields("features")
        is_selected = span.proven | (score >= thresholds[span.kind])
        return F.when(
            is_selected, F.struct(sort_key.alias("order"), scored_span.alias("span"))
        )

    selected_spans = F.sort_array(
        F.array_compact(F.zip_with("proposed", scores, select_span))
    )["span"]
    return (
        documents.select("doc_id", _sanitize_text())
        .withColumn("proposed", find_candidate_spans(F.col("text")))
        .withColumn("spans", let(selected_spans, _drop_nested_spans))
        .select(
            "doc_id",
            "spans",
            _redact_spans(F.col("text"), F.col("spans")).alias("redacted"),
        )
    )


def _sanitize_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_stops: Column) -> Column:
        return F.filter(spans, lambda span, i: span.proven | (span.stop > max_stops[i]))

    return let(running(spans["stop"], F.greatest), filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(encoded_text: Column) -> Column:
        def build_segment(span: Column, max_stop: Column) -> Column:
            gap = between(
                encoded_text, max_stop, F.coalesce(span.start, F.length(text))
            )
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.isNull() | (span.start >= max_stop),
                F.concat_ws("", gap, placeholder),
            )

        return F.array_join(
            F.zip_with(spans, running(spans["stop"], F.greatest), build_segment), ""
        )

    return F.when(
        F.size(spans) > 0, let(code_points(text), build_redacted_text)
    ).otherwise(text)
