"""Detect and redact personally identifiable information (PII).

Strict patterns match the unambiguous cases. Loose patterns generate many more candidate spans, which overlap and are
often false positives. Gradient-boosted trees score each candidate on its format and context, and calibrated
thresholds decide which are also redacted.
"""

from saldo.llm.pii.candidates import BASE_KINDS, KINDS
from saldo.llm.pii.detector import Detector, find_personal_data, fit_detector
from saldo.llm.pii.examples import planted_examples

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "Detector",
    "find_personal_data",
    "fit_detector",
    "planted_examples",
]
