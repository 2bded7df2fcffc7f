"""Brute-force, single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import csv
import math
import re

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of all positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance over code points, evaluating the full dynamic programming table."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_near_percentile(values: np.ndarray, percent: int, estimate: float) -> bool:
    """Return whether ``estimate`` is in ``values`` and its rank error is at most 0.1% of the count plus one."""
    min_rank = np.sum(values < estimate - 1e-8) + 1
    max_rank = np.sum(values <= estimate + 1e-8)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= len(values) * percent / 100 <= max_rank + tolerance
    )


def fit_logistic_regression(
    features, labels, weights=1.0, ridge: float = 0.0
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the weighted log loss, using damped Newton steps."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0.0] + [ridge] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(80):
        probs = predict_logistic_proba(coefficients, features)
        gradient = (
            design.T @ (weights * (probs - np.asarray(labels))) + penalty @ coefficients
        )
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients


def predict_logistic_proba(coefficients: np.ndarray, features) -> np.ndarray:
    """Return the predicted probabilities. The first element of ``coefficients`` is the intercept."""
    return 0.5 + 0.5 * np.tanh(
        (coefficients[0] + np.asarray(features) @ coefficients[1:]) / 2
    )


def evidence(mask: np.ndarray, targets: np.ndarray) -> tuple[int, int, float, float]:
    """Return the positive count, negative count, WOE and IV of the rows selected by ``mask``."""
    positives = int(targets[mask].sum())
    negatives = int((1 - targets[mask]).sum())
    p = max(positives, 0.5) / targets.sum()
    q = max(negatives, 0.5) / (1 - targets).sum()
    return positives, negatives, math.log(p / q), float((p - q) * math.log(p / q))


def numeric_bins(values, targets) -> list[tuple]:
    """Return each bin's bounds and :func:`evidence` statistics, rescanning the rows for every candidate cut point."""
    values, targets = np.asarray(values, float), np.asarray(targets, int)
    sorted_values = np.sort(values)
    cuts = sorted(
        {
            float(sorted_values[-(-len(values) * percent // 100) - 1])
            for percent in range(1, 100)
        }
    )

    def split(low: float, high: float) -> list[tuple]:
        in_bin = (values > low) & (values <= high)
        best_cut = None
        iv_threshold = 1.05 * evidence(in_bin, targets)[3]
        for cut in cuts:
            left = in_bin & (values <= cut)
            right = in_bin & (values > cut)
            split_iv = evidence(left, targets)[3] + evidence(right, targets)[3]
            if (
                20 * min(left.sum(), right.sum()) >= len(values)
                and split_iv > iv_threshold
            ):
                best_cut, iv_threshold = cut, split_iv
        if best_cut is not None:
            return split(low, best_cut) + split(best_cut, high)
        return [
            (
                *(bound if math.isfinite(bound) else None for bound in (low, high)),
                *evidence(in_bin, targets),
            )
        ]

    return split(-math.inf, math.inf)


class PlainScorecard:
    """Binning, feature selection and maximum-likelihood fitting on a pandas DataFrame of complete borrower records."""

    def __init__(self, borrowers: pd.DataFrame, numeric, categorical) -> None:
        targets = borrowers.target.to_numpy(int)
        self.bins = {name: numeric_bins(borrowers[name], targets) for name in numeric}
        self.iv = {
            name: sum(stats[-1] for stats in bins) for name, bins in self.bins.items()
        }
        self.category_woe = {}
        for name in categorical:
            column = borrowers[name]
            groups = column.map(repr).where(
                20 * column.map(column.value_counts()) >= len(column), "pooled"
            )
            group_stats = {
                group: evidence((groups == group).to_numpy(), targets)
                for group in set(groups)
            }
            self.category_woe[name] = {
                value: group_stats[group][2]
                for value, group in zip(column, groups, strict=True)
            }
            self.iv[name] = sum(stats[3] for stats in group_stats.values())
        self.kept = [name for name, iv in self.iv.items() if iv > 0.001]
        self.solution = fit_logistic_regression(self.woe(borrowers)[self.kept], targets)

    def woe(self, df: pd.DataFrame) -> pd.DataFrame:
        """Encode the predictors in ``df`` as weights of evidence."""
        return pd.DataFrame(
            {
                name: [self._woe_of(name, value) for value in df[name]]
                for name in self.iv
            }
        )

    def points(self, df: pd.DataFrame) -> list[float]:
        """Return the scorecard points for each row of ``df``."""
        return (
            487.122
            - 28.8539 * (self.solution[0] + self.woe(df)[self.kept] @ self.solution[1:])
        ).tolist()

    def _woe_of(self, name: str, value) -> float:
        if pd.isna(value):
            return 0.0
        if name in self.category_woe:
            return self.category_woe[name].get(value, 0.0)
        return next(
            woe
            for _, high, _, _, woe, _ in self.bins[name]
            if high is None or value <= high
        )


def parse_applicant(line: str) -> tuple | None:
    """Parse a line into its status and twelve fields. Return None for empty and header lines."""
    if not line or line.startswith("row_id,"):
        return None
    fields = _split_csv_strict(line)
    if fields is None or len(fields) != 12:
        return ("bad_shape", *[None] * 12)
    row_id, target, *numbers, housing, occupation = (
        None if field in ("", "NA") else field for field in fields
    )
    if row_id is None or not (
        row_id.isascii() and row_id.isdigit() and len(row_id) <= 18
    ):
        return ("bad_id", *[None] * 12)
    if target not in (None, "0", "1") or not all(
        number is None or _is_number(number) for number in numbers
    ):
        return ("bad_value", *[None] * 12)
    return (
        "ok",
        int(row_id),
        target and int(target),
        *(text and float(text) for text in numbers),
        housing,
        occupation,
    )


def _is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII)
    ) and math.isfinite(float(text))


def _split_csv_strict(line: str) -> list[str] | None:
    """Split on commas outside quotes. Return None unless every field is either unquoted or fully quoted."""
    raw_fields, start, in_quotes = [], 0, False
    for index, char in enumerate(line + ","):
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            raw_fields.append(line[start:index])
            start = index + 1
    fields = [
        next(csv.reader([raw]))[0] if raw.startswith('"') else raw for raw in raw_fields
    ]
    requoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    is_valid = all(
        '"' not in raw or raw == expected
        for raw, expected in zip(raw_fields, requoted, strict=True)
    )
    return fields if is_valid and not in_quotes else None
