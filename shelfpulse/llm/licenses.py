"""Detect licence statements using an ordered list of rules.

A single Aho-Corasick pass prefilters the rules by keyword, and only those candidates run their
regular expression. Overlapping detections are resolved by containment, then by priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.arrays import plain_words
from shelfpulse.llm.documents import (
    map_text_batches,
    broadcast_model,
    with_struct_fields,
)
from shelfpulse.llm.license_rules import RULES, LicenseRule

_DETECTION_SCHEMA = "rule: int, label: string, priority: int, start: int, stop: int, suppressed: boolean"


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning the word offsets ``[start, stop)``."""

    rule: int
    label: str | None
    priority: int
    start: int
    stop: int
    suppressed: bool = False


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the unsuppressed ``licenses`` and a ``license_score``.

    Rules match the full text's alphanumeric words in ASCII lower case, joined by single spaces, so
    punctuation and line breaks inside a statement are ignored. ``licenses`` is sorted and
    deduplicated. The score is their highest priority, from 0 for none to 1 for an SPDX tag.

    Null text is treated as empty. Rows are scanned independently, so duplicates get the same result.
    """
    scanner_bc = broadcast_model(docs.sparkSession, LicenseScanner(rules))

    def scan_batch(texts: pa.Array) -> Iterable:
        tokenized = map(plain_words, texts.to_pylist())
        return zip(*((len(words), scanner_bc.value.scan(words)) for words in tokenized))

    schema = f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>"
    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return with_struct_fields(docs, map_text_batches(scan_batch, schema)).withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(accepted.label)),
            "license_score": F.zeroifnull(F.array_max(accepted.priority)) / 100,
        }
    )


class LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        if not rules:
            raise ValueError("Give at least one rule")
        self.rules = rules
        # A match consumes its leading space but not its trailing space.
        self.patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            key = f" {rule.keyword}"
            self.keywords.add_word(key, (*self.keywords.get(key, ()), rule_idx))
        self.keywords.make_automaton()

    def scan(self, words: list[bytes]) -> list[Detection]:
        text = f" {b' '.join(words).decode(errors='replace')} "
        candidates = {rule_indices for _, rule_indices in self.keywords.iter(text)}
        return resolve_overlaps(
            [
                d
                for rule_indices in candidates
                for i in rule_indices
                for d in self._run(i, text)
            ]
        )

    def _run(self, rule_idx: int, text: str) -> Iterable[Detection]:
        rule = self.rules[rule_idx]
        start = 0
        char_offset = 0
        for match in self.patterns[rule_idx].finditer(text):
            start = start + text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Detection(
                rule_idx, rule.label, rule.priority, start, start + match[0].count(" ")
            )


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Return all detections sorted by position, flagging those suppressed by an overlap.

    A detection contained in a longer one is suppressed, as the longer match is more specific.
    Remaining overlaps are resolved by highest priority, then by rule order.
    """
    outermost, max_stop = [], 0
    for detection in sorted(
        detections, key=lambda d: (d.start, -d.stop, -d.priority, d.rule)
    ):
        if detection.stop > max_stop:
            outermost.append(detection)
            max_stop = detection.stop
    accepted, covered_positions = set(), set()
    for detection in sorted(outermost, key=lambda d: (-d.priority, d.rule, d.start)):
        if covered_positions.isdisjoint(span := range(detection.start, detection.stop)):
            accepted.add(detection)
            covered_positions.update(span)
    sorted_detections = sorted(detections, key=lambda d: (d.start, d.rule))
    return [
        detection._replace(suppressed=detection not in accepted)
        for detection in sorted_detections
    ]
