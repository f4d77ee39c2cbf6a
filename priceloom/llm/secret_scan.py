"""Credential detection using a single deterministic finite automaton (DFA) for all rules.

The combined DFA scans each text once in reverse, so it accepts exactly where a rule's match starts.
Each rule's anchored DFA then runs forward from only these few candidates to find the match end.
The scan needs no shuffle, and its cost per byte does not depend on the number of rules.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.automaton import compile_patterns
from priceloom.llm.spans import replace_spans
from priceloom.llm.texts import TextBuffer, lists, map_texts, find_segment_indices


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Its `pattern` matches are leftmost-longest and do not overlap each other.

    A match that does not also fully match `requires` is discarded, but still consumes its input.
    Put counted repetitions in `requires`: in the combined DFA they would multiply the state count.
    """

    kind: str
    pattern: str
    requires: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

# Assignments to credential-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign", _ASSIGNMENT_PATTERN + "+", requires=_ASSIGNMENT_PATTERN + "{6,}"
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", requires=r".{20,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*"
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"Bearer [\w.~+/-]+=*", requires=r".{27,}"),
    SecretRule("url_password", r"://[\w.%+-]+:[\w.%+!$~-]+@"),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]+", requires=r".{40,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", requires=r".{15,}"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = RULES
) -> Column:
    """Return all secrets in a text as an array of (`kind`, `start`, `end`), empty for null text.

    Offsets are zero-based code points, and `end` is exclusive. Spans are ordered by start and
    then by rule. Spans from different rules may overlap.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return map_texts(text, SecretScanner(rules).spans, return_type)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `replacement`. Nulls and other columns are unchanged."""
    spans = find_secret_spans("text", rules)
    return docs.withColumn("text", replace_spans(F.col("text"), spans, replacement))


class SecretScanner:
    """Compiles rules into DFAs and scans texts with them."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [rule.pattern for rule in rules]
        self.kinds = pa.array([rule.kind for rule in rules], pa.string())
        self.combined = compile_patterns(patterns, anywhere=True, backwards=True)
        self.anchored = [compile_patterns([pattern]) for pattern in patterns]
        self.required = [
            rule.requires and compile_patterns([rule.requires]) for rule in rules
        ]

    def spans(self, texts: TextBuffer) -> pa.Array:
        """Return the secret spans of each text; see `find_secret_spans` for the format."""
        reversed_bounds = len(texts.data) - texts.bounds[1:]
        states = self.combined.scan(texts.data[::-1], reversed_bounds)[::-1]
        starts = np.flatnonzero(self.combined.accepts.astype(bool)[states])
        rule_masks = self.combined.accepts[states[starts]]
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self.kinds))
            for start, end in self._matches(
                rule_id, texts, starts[(rule_masks >> rule_id) & 1 == 1]
            )
        )
        start, rule_id, end = np.array(matches, np.int64).reshape(-1, 3).T
        columns = [self.kinds.take(rule_id), *texts.code_points(np.stack([start, end]))]
        spans = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
        return lists(spans, find_segment_indices(texts.bounds, start), len(texts))

    def _matches(
        self, rule_id: int, texts: TextBuffer, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        text_ends = texts.bounds[find_segment_indices(texts.bounds, starts) + 1] - 1
        validator, end = self.required[rule_id], 0
        for start, limit in zip(starts.data, text_ends.data):
            if start >= end:
                end = self.anchored[rule_id].longest_match(texts.data, start, limit)
                if (
                    not validator
                    or validator.longest_match(texts.data, start, end) == end
                ):
                    yield start, end
