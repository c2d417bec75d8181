"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Values that match a strict format are always redacted. For the rest, high-recall patterns generate overlapping
candidate spans, boosted trees score each on format and context features, and a calibrated threshold per kind
filters them. The corpus is read once, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from skyledger.llm.documents import (
    clean_text,
    map_slices,
    make_sliced_udf,
    select_texts,
)
from skyledger.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from skyledger.llm.spans import redact

MAX_TRAINING_CANDIDATES = 200_000

_DETECTED_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, certain: BOOLEAN, probability: DOUBLE>>"
_DETECTED_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "certain": pa.bool_(),
    "probability": pa.float64(),
}
_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(feature_matrix)))


def fit(
    labelled: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train a span model on ``text`` and ground-truth ``spans``, sampling at most ``max_candidates`` by hash.

    A third of the texts is held out to calibrate the probabilities and to find, for each kind, the lowest
    threshold of at least 0.5 that achieves ``precision``. Raises ``ValueError`` if the training or holdout split
    lacks positive or negative candidates.
    """
    texts = labelled.select(
        clean_text(F.col("text")).alias("text"),
        "spans",
        F.xxhash64("text").alias("lot"),
    )
    candidates = map_slices(
        texts,
        "text",
        _label_candidates,
        "lot BIGINT, kind STRING, label BOOLEAN, features ARRAY<FLOAT>",
    )
    sample = (
        candidates.orderBy(F.xxhash64("lot", "features"))
        .limit(max_candidates)
        .toArrow()
    )
    labels, kinds, is_holdout = (
        sample["label"].to_numpy(),
        sample["kind"].to_numpy(),
        sample["lot"].to_numpy() % 3 == 0,
    )
    if any(
        len(set(labels[split_mask])) < 2 for split_mask in (is_holdout, ~is_holdout)
    ):
        raise ValueError(
            "Training needs both true and false candidates, in enough texts to hold a third out"
        )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: _find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's ``doc_id``, PII ``spans`` sorted by kind and start, and ``redacted`` text.

    Strict-format spans are marked ``certain`` and may overlap those of other kinds. Predicted spans never overlap
    another span: conflicts are resolved by highest probability, then greatest length, then earliest start.
    Null text is treated as empty and has no spans, null ids are preserved, duplicate rows produce duplicate
    results, and empty input returns no rows. Each text is scanned in full.
    """
    with_spans = select_texts(documents).withColumn(
        "spans",
        make_sliced_udf(partial(_detect_spans, model), _DETECTED_SPANS_SCHEMA)(
            F.col("text")
        ),
    )
    return with_spans.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def _label_candidates(batch: pa.RecordBatch) -> list:
    rows = []
    for row in batch.to_pylist():
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
            if span
        }
        for span in find_candidate_spans(row["text"]):
            rows.append(
                (
                    row["lot"],
                    span.kind,
                    span in true_spans,
                    list(map(float, features(row["text"], span))),
                )
            )
    return [[row[column] for row in rows] for column in range(4)]


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _detect_spans(model: SpanModel, texts: pa.Array) -> pa.Array:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    texts_by_row = dict(
        zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True)
    )
    accepted: dict[int, list[tuple[float, Span]]] = {row: [] for row in texts_by_row}
    candidates = (
        (row, span)
        for row, text in texts_by_row.items()
        for span in find_candidate_spans(text)
    )
    for chunk in batched(candidates, _CANDIDATE_BATCH_SIZE):
        probabilities = model.probabilities(
            np.array(
                [features(texts_by_row[row], span) for row, span in chunk], np.float32
            )
        )
        for (row, span), probability in zip(chunk, probabilities.tolist(), strict=True):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((probability, span))
    spans_per_row = [
        _select_spans(texts_by_row[row], accepted[row]) if row in texts_by_row else []
        for row in range(len(texts))
    ]
    return pa.array(spans_per_row, pa.list_(pa.struct(_DETECTED_SPAN_FIELDS)))


def _select_spans(text: str, accepted: list[tuple[float, Span]]) -> list[tuple]:
    selected, covered = [], bytearray(len(text))
    ranked = sorted(
        accepted,
        key=lambda scored: (
            -scored[0],
            scored[1].start - scored[1].end,
            scored[1].start,
        ),
    )
    for is_strict, scored_spans in (
        (True, ((1.0, span) for span in find_strict_spans(text))),
        (False, ranked),
    ):
        for probability, span in scored_spans:
            if is_strict or not any(covered[span.start : span.end]):
                covered[span.start : span.end] = b"\x01" * (span.end - span.start)
                selected.append((*span, is_strict, probability))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
