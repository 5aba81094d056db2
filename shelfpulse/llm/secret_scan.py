"""Finding and blanking out credentials, with one automaton for all rules.

The combined automaton reads every byte once, from the end, and so marks where a match of any rule
begins. Only at those rare places does the rule's own automaton run forward to find the end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfpulse.llm.arrays import find_equal_runs
from shelfpulse.llm.automata import compile_automaton
from shelfpulse.llm.frames import unpack_row, pack_row, with_text_columns
from shelfpulse.llm.texts import to_utf8_buffer


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Its matches are the leftmost, longest and non-overlapping of ``pattern``.

    A match that is not also a whole match of ``confirm`` is dropped. Demands on length belong
    there, where they do not multiply the states of the combined automaton.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def _build_prefix_rule(kind: str, lead: str, body: str, least: int) -> Rule:
    return Rule(kind, f"{lead}{body}+", f"{lead}{body}{{{least},}}")


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)

BASE_RULES = (
    _build_prefix_rule("assign", _ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]", 6),
    _build_prefix_rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The published formats of private keys, web tokens and some services' access tokens.
_KEY_BEGIN, _KEY_END = (
    f"-----{word} [A-Z ]*PRIVATE KEY-----" for word in ("BEGIN", "END")
)
FORMAT_RULES = (
    Rule("private_key", rf"{_KEY_BEGIN}([A-Za-z0-9+/=\s]*{_KEY_END})?"),
    _build_prefix_rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"[\w-]", 16),
    _build_prefix_rule("bearer", "Bearer ", r"[\w.~+/=-]", 32),
    _build_prefix_rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    _build_prefix_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    _build_prefix_rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("url_password", r"://[\w.%-]+:[\w.%!$*+=~-]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every match in the whole text.

    Places count code points from 0 and exclude the end. Matches are ordered by start, then as the
    rules are; those of different rules may overlap. Nothing is shuffled.

    A null or empty text has no matches, and no other column is read. Every row gets its own
    result, repeated or not, and an empty table gives an empty result.
    """
    scanner = _Scanner(rules)
    columns = "secrets array<struct<kind string, start long, end long>>"
    return with_text_columns(docs, lambda texts: [scanner.scan(texts)], columns)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """``docs`` with each match of ``scan_secrets`` replaced by ``marker``, overlapping ones by one.

    Every row stays, and a text without secrets, null or not, stays as it is.
    """
    scanner = _Scanner(rules)
    rows = docs.select(pack_row(), "text")
    scanned = with_text_columns(
        rows, lambda texts: [scanner.redact(texts, marker)], "clean string"
    )
    text = coalesce("clean", "text")
    return unpack_row(scanned.select(col("row").withField("text", text).alias("row")))


class _RuleMatcher:
    """Follows one rule forward from the places where its matches can begin."""

    def __init__(self, rule: Rule):
        automaton = compile_automaton([rule.pattern, rule.confirm or rule.pattern])
        self._classes = automaton.classes
        self._moves = automaton.moves.tolist()
        self._accepts = automaton.accepts.tolist()
        if self._accepts[0] & 1:
            raise ValueError(f"The rule {rule.kind} matches an empty text")
        self._dead = [
            set(moves) == {state} and not self._accepts[state]
            for state, moves in enumerate(self._moves)
        ]

    def matches(self, text: bytes, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        index = 0
        while index < len(starts):
            start = int(starts[index])
            state, end, confirmed = 0, start + 1, False
            for place in range(start, len(text)):
                state = self._moves[state][self._classes[text[place]]]
                if self._dead[state]:
                    break
                if self._accepts[state] & 1:
                    end = place + 1
                    confirmed = self._accepts[state] & 2
            if confirmed:
                yield start, end
            index = np.searchsorted(starts, end)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._kinds = [rule.kind for rule in rules]
        self._combined = compile_automaton(
            [rule.pattern for rule in rules], find_starts=True
        )
        self._matchers = [_RuleMatcher(rule) for rule in rules]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        secrets = [[] for _ in range(len(texts))]
        for row, text, matches in self._texts_with_matches(texts):
            counted_to = characters = 0
            for start, kind, end in matches:
                characters += _count_code_points(text[counted_to:start])
                counted_to = start
                secrets[row].append(
                    (kind, characters, characters + _count_code_points(text[start:end]))
                )
        return secrets

    def redact(self, texts: pa.Array, marker: str) -> list[str | None]:
        """The texts that change; null for the others, which need not travel back."""
        redacted = [None] * len(texts)
        for row, text, matches in self._texts_with_matches(texts):
            kept, hidden_to = [], 0
            for start, _, end in matches:
                if start >= hidden_to:
                    kept.append(text[hidden_to:start])
                hidden_to = max(hidden_to, end)
            redacted[row] = (
                marker.encode().join([*kept, text[hidden_to:]]).decode(errors="replace")
            )
        return redacted

    def _texts_with_matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, bytes, list[tuple]]]:
        """Each such row, its bytes, and the start, kind and end of its matches in them."""
        data, offsets = to_utf8_buffer(texts)
        states = self._combined.states_after(data[::-1])[::-1]
        places = np.flatnonzero((self._combined.accepts > 0).take(states))
        rule_bits = self._combined.accepts[states[places]]
        rows = np.searchsorted(offsets, places, side="right") - 1
        for first, count in zip(*find_equal_runs(rows)):
            row, own = rows[first], slice(first, first + count)
            text, starts = (
                data[offsets[row] : offsets[row + 1]],
                places[own] - offsets[row],
            )
            found = sorted(
                (start, rule, end)
                for rule, matcher in enumerate(self._matchers)
                for start, end in matcher.matches(
                    text, starts[rule_bits[own] >> rule & 1 == 1]
                )
            )
            if found:
                yield row, text, [
                    (start, self._kinds[rule], end) for start, rule, end in found
                ]


def _count_code_points(data: bytes) -> int:
    return len(data.decode(errors="replace"))
