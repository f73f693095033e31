"""Risk scoring and classification. Values supplied by an assessor are never overwritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from govlake.model.tables import SCORE_TYPE

RISK_CLASSES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


@dataclass(frozen=True)
class RiskPolicy:
    """Risk class thresholds and the weights for blending vulnerability and regulatory scores."""

    medium_from: float = 4
    high_from: float = 7
    critical_from: float = 9
    vulnerability_weight: int = 1
    regulatory_weight: int = 1

    def classify(self, score: Column) -> Column:
        """Return the risk class for a score, or null if the score is null."""
        low, medium, high, critical = RISK_CLASSES
        return (
            when(score < self.medium_from, low)
            .when(score < self.high_from, medium)
            .when(score < self.critical_from, high)
            .when(score.isNotNull(), critical)
        )

    def class_or_default(self, class_column: str, score_column: str) -> Column:
        return coalesce(class_column, self.classify(col(score_column)))

    def blend(self, vulnerability: Column, regulatory: Column) -> Column:
        """Return the weighted mean of the two scores, ignoring nulls."""
        weighted_sum = (
            vulnerability * self.vulnerability_weight
            + regulatory * self.regulatory_weight
        )
        weighted_mean = mean_score(
            weighted_sum, lit(self.vulnerability_weight + self.regulatory_weight)
        )
        return coalesce(weighted_mean, vulnerability, regulatory)


DEFAULT_POLICY = RiskPolicy()


def mean_score(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to two decimal places, or null if `count` is zero.

    Decimal division could round a mean just below the midpoint up to it, so truncate to avoid double rounding.
    """
    thousandths = call_function("div", total * 1000, when(count > 0, count))
    return (thousandths.cast("decimal(20,0)") / 1000).cast(SCORE_TYPE)
