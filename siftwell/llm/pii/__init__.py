"""PII detection and redaction: pattern matching finds candidate spans, and boosted trees classify them."""

from siftwell.llm.pii.model import PiiModel

__all__ = ["PiiModel"]
