"""PII detection and masking using strict patterns, plus a trained tagger for what they miss."""

from standledger.llm.pii.detection import (
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from standledger.llm.pii.examples import label_excerpts

__all__ = ["find_personal_data", "label_excerpts", "mask_personal_data", "train_tagger"]
