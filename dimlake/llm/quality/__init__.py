"""Filter low-quality text with heuristic rules, then a calibrated classifier on hashed n-grams."""

from dimlake.llm.quality.classifier import QualityModel, train_quality_model
from dimlake.llm.quality.rules import Rules
from dimlake.llm.quality.scoring import assess_quality, drop_low_quality

__all__ = [
    "QualityModel",
    "Rules",
    "assess_quality",
    "drop_low_quality",
    "train_quality_model",
]
