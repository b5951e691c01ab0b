"""Detect license statements using prioritized signature rules.

The rules are the regular expressions in `license_rules.txt`. Each rule runs only on texts that
contain its keyword, so most texts skip regex matching entirely. A detection contained in another
is suppressed, such as "cc by" within "cc by nc", or "general public license" within
"lesser general public license". Scanning is map-only and requires no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from bandwatch.llm.batches import Columns, with_computed_columns
from bandwatch.llm.words import normalize_ascii, split_words


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def load_default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the package, highest priority first."""
    rules, confidence = [], 1.0
    rules_text = (
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )
    for line in rules_text.splitlines():
        if line.startswith("["):
            confidence = float(line[1 : line.index("]")])
        elif line and not line.startswith("#"):
            rules.append(LicenseRule(*line.split(maxsplit=2), confidence))
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan `docs` for licenses, adding `n_words`, `detections`, `licenses` and `license_score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    detection has its rule's `label`, `pattern` and `confidence`, word offsets `start` and `stop`,
    and a `suppressed` flag; for identical spans, the earlier rule takes precedence. `licenses` holds
    the sorted labels of unsuppressed detections, and the score is their highest confidence.

    Only the text is used, without truncation, so duplicate rows and rows with a null id are scanned
    as usual. Null or empty text has no words, no detections and a score of 0. Empty input gives
    empty output. Input columns with the same names as the output columns are overwritten.
    """
    rules = load_default_rules() if rules is None else rules
    priorities_by_keyword: dict[str, list[int]] = defaultdict(list)
    for priority, rule in enumerate(rules):
        priorities_by_keyword[rule.keyword].append(priority)
    keywords = pa.array(priorities_by_keyword, pa.string())
    priority_lists = list(priorities_by_keyword.values())

    def scan_batch(texts: pa.Array) -> Columns:
        normalized = normalize_ascii(texts)
        words = split_words(normalized)
        keyword_ids = (
            pc.index_in(words.vocabulary, keywords)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        priorities_by_text: dict[int, list[int]] = defaultdict(list)
        for text_idx, keyword_id in set(
            zip(
                words.owners()[keyword_ids >= 0].tolist(),
                keyword_ids[keyword_ids >= 0].tolist(),
            )
        ):
            priorities_by_text[text_idx] += priority_lists[keyword_id]
        detections: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, priorities in priorities_by_text.items():
            padded_text = " ".join(
                ["", *filter(None, normalized[text_idx].as_py().split(" ")), ""]
            )
            spans = [
                (*span, p)
                for p in priorities
                for span in _find_match_spans(rules[p].pattern, padded_text)
            ]
            detections[text_idx] = _resolve_detections(spans, rules)
        return words.counts, detections

    schema = """n_words BIGINT, detections ARRAY<STRUCT<
        label: STRING, pattern: STRING, confidence: DOUBLE,
        start: BIGINT, stop: BIGINT, suppressed: BOOLEAN>>"""
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return with_computed_columns(docs, ["text"], scan_batch, schema).withColumns(
        {
            "licenses": sort_array(array_distinct(unsuppressed["label"])),
            "license_score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )


def _find_match_spans(pattern: str, padded_text: str) -> Iterator[tuple[int, int]]:
    """Yield each match's word offsets. Expects exactly one space before and after every word."""
    start = char_offset = 0
    for match in re.finditer(f" (?:{pattern})(?= )", padded_text):
        start += padded_text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield start, start + match[0].count(" ")


def _resolve_detections(
    spans: list[tuple[int, int, int]], rules: Sequence[LicenseRule]
) -> list[tuple]:
    """Build detections from (start, stop, priority), outer spans first, suppressing nested ones."""
    detections, max_stop = [], 0
    for start, stop, priority in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        rule = rules[priority]
        detections.append(
            (rule.label, rule.pattern, rule.confidence, start, stop, stop <= max_stop)
        )
        max_stop = max(max_stop, stop)
    return detections
