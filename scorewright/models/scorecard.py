"""A points scorecard: logistic regression on the weight of evidence (WoE) of the informative predictors."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from scorewright.models.binning import CATEGORY_SCHEMA, Bin, Binning
from scorewright.models.logistic import (
    MAX_ITERATIONS,
    LinearFit,
    fit_maximum_likelihood,
)
from scorewright.operators.splits import ClassSizes
from scorewright.runtime import create_small_df
from scorewright.sources import folders

# A predictor is selected only if its information value exceeds this threshold.
MIN_INFORMATION_VALUE = 0.001

_DEFINITION_FILE = "scorecard.json"


@dataclass(frozen=True)
class PointScale:
    """``points = offset - factor * log-odds of default``.

    The default gives 600 points at good-to-bad odds of 50:1 and 20 more for each doubling of the odds.
    """

    offset: float = 487.122
    factor: float = 28.8539

    @classmethod
    def anchored(
        cls, points: float, at_odds: float, points_to_double: float
    ) -> PointScale:
        """Create a scale that gives ``points`` at good-to-bad odds of ``at_odds``."""
        factor = points_to_double / math.log(2)
        return cls(points - factor * math.log(at_odds), factor)


def select_informative_predictors(
    binning: Binning, threshold: float = MIN_INFORMATION_VALUE
) -> list[str]:
    """Return the predictors whose information value is strictly above ``threshold``."""
    return [
        predictor
        for predictor in binning.bins
        if binning.information_value(predictor) > threshold
    ]


@dataclass(frozen=True)
class Scorecard:
    """Bins, coefficients and a point scale. Higher scores mean lower risk."""

    binning: Binning
    model: LinearFit
    scale: PointScale

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        numeric: Sequence[str],
        categorical: Sequence[str],
        max_iter: int = MAX_ITERATIONS,
        scale: PointScale = PointScale(),
    ) -> Scorecard:
        """Bin the predictors and regress ``target_col`` on the informative ones. ``df`` must have no missing values."""
        binning = Binning.fit(df, target_col, numeric, categorical)
        woe_df = binning.transform_fitted(df)
        return cls(
            binning,
            fit_maximum_likelihood(
                woe_df, target_col, select_informative_predictors(binning), max_iter
            ),
            scale,
        )

    @property
    def predictors(self) -> list[str]:
        """The names of the selected predictors."""
        return list(self.model.coefficients)

    def with_points(self, woe_df: DataFrame) -> DataFrame:
        """Add ``points`` to rows whose predictors are already WoE-encoded."""
        return woe_df.withColumn(
            "points", self.scale.offset - self.scale.factor * self.model.log_odds()
        )

    def score(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Replace the raw predictors with their WoE values and add ``points``."""
        return self.with_points(self.binning.transform(df, row_id_col))

    def points_table(self, spark: SparkSession) -> DataFrame:
        """Return the base points and the points per bin. A borrower's score is the base plus their bins' points."""
        intercept = self.model.intercept
        factor = self.scale.factor
        base_row = (
            "intercept",
            0,
            None,
            intercept,
            self.scale.offset - factor * intercept,
        )
        bin_rows = [
            (
                predictor,
                bin_.bin_no,
                bin_.woe,
                coefficient,
                -factor * coefficient * bin_.woe,
            )
            for predictor, coefficient in self.model.coefficients.items()
            for bin_ in self.binning.bins[predictor]
        ]
        schema = "predictor string, bin_no int, woe double, coefficient double, points double"
        return create_small_df(
            spark, [base_row, *bin_rows] if self.binning.sizes.has_both else [], schema
        )

    def save(self, path: str) -> None:
        """Save the scorecard to a directory that does not hold one yet. Writing the definition commits the save."""
        binning = self.binning
        categories_dir = f"categories-{uuid.uuid4().hex}"
        binning.categories.write.parquet(f"{path}/{categories_dir}")
        definition = {
            "numeric": binning.numeric,
            "categorical": binning.categorical,
            "categories": categories_dir,
            "sizes": binning.sizes,
            "model": self.model,
            "scale": self.scale,
        }
        definition_json = json.dumps(definition, default=asdict, indent=1)
        folders.publish_text(
            binning.categories.sparkSession,
            f"{path}/{_DEFINITION_FILE}",
            definition_json,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully saved scorecard."""
        return folders.exists(spark, f"{path}/{_DEFINITION_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load a scorecard written by :meth:`save`."""
        definition = json.loads(folders.read_text(spark, f"{path}/{_DEFINITION_FILE}"))
        numeric, categorical = (
            {
                predictor: [Bin(**bin_fields) for bin_fields in bins]
                for predictor, bins in definition[predictor_type].items()
            }
            for predictor_type in ("numeric", "categorical")
        )
        categories_df = spark.read.schema(CATEGORY_SCHEMA).parquet(
            f"{path}/{definition['categories']}"
        )
        binning = Binning(
            numeric, categorical, categories_df, ClassSizes(*definition["sizes"])
        )
        return cls(
            binning, LinearFit(**definition["model"]), PointScale(**definition["scale"])
        )
