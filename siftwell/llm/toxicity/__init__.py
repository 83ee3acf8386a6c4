"""Toxicity scoring with a weighted finite-state grammar of insults and threats."""

from siftwell.llm.toxicity.model import ToxicityModel

__all__ = ["ToxicityModel"]
