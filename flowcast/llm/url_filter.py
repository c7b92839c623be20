"""Classify URLs against allow and block rules using a bit-parallel wildcard automaton.

Each rule character maps to one bit in a state vector of 64-bit words. For each input byte, the vector is shifted
and masked with the states that accept that byte (Shift-And), while states before a ``*`` also have a self-loop.
This matches all rules against all URLs in a batch at once, without backtracking.
"""

import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from flowcast.llm.batches import as_struct, flatten_bytes, batched_udf
from flowcast.llm.documents import clean_text
from flowcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
MAX_RULE_BYTES = 1 << 20

# The automaton's input is ".host#path". "#" is a safe delimiter because hosts and paths never contain it,
# and the leading dot lets one glob match both a host and its subdomains.
_HOST_END = "#"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ANY_BYTE = np.arange(256) != ord(_HOST_END)
_CONTINUATION = np.arange(256) >> 6 == 2
_STATE_WORDS_PER_BATCH = 1 << 16
_STEPS_BETWEEN_CHECKS = 8


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with an optional path prefix.

    A pattern is a bare host or a host and path, such as ``example.com/en/``. ``*`` matches any number of
    characters and ``?`` matches one, but neither crosses from the host into the path. Hosts are
    case-insensitive (ASCII only) and paths are case-sensitive.
    """

    verdict: str
    pattern: str


class Automaton(NamedTuple):
    """Compiled rules: per-byte transition and self-loop bitmasks, plus initial and accepting state bitmasks."""

    rules: list[Rule]
    advance: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    accepting: np.ndarray


def compile_rules(rules: Iterable[Rule]) -> Automaton:
    """Compile rules into an automaton in which the lowest accepting bit has the highest priority.

    Longer patterns take precedence, and block rules win ties. The masks use 64 bytes per rule byte and are
    sent to every task, so rule sets larger than ``MAX_RULE_BYTES`` are rejected.
    """
    ranked = sorted(
        {Rule(*rule) for rule in rules},
        key=lambda rule: (-len(rule.pattern), rule.verdict == ALLOW, rule),
    )
    if invalid_rules := [
        rule
        for rule in ranked
        if rule.verdict not in (ALLOW, BLOCK) or _HOST_END in rule.pattern
    ]:
        raise ValueError(f"not a rule: {invalid_rules[0]}")
    globs = [_to_glob(rule.pattern) for rule in ranked]
    num_states = sum(1 + len(glob) - glob.count(b"*") for glob in globs)
    if num_states > MAX_RULE_BYTES:
        raise ValueError(
            f"the rules take {num_states} bytes, more than {MAX_RULE_BYTES}"
        )

    advance, stay = np.zeros((2, 256, num_states // 64 + 1), np.uint64)
    initial, accepting = np.zeros((2, num_states // 64 + 1), np.uint64)
    state_bits = (
        (state // 64, np.uint64(1 << state % 64)) for state in range(num_states)
    )
    for glob in globs:
        word, bit = next(state_bits)
        initial[word] |= bit
        for byte in glob:
            if byte == ord("*"):
                stay[_ANY_BYTE, word] |= bit
                continue
            word, bit = next(state_bits)
            if byte == ord("?"):
                advance[_ANY_BYTE & ~_CONTINUATION, word] |= bit
                stay[_CONTINUATION, word] |= bit
            else:
                advance[byte, word] |= bit
        accepting[word] |= bit
    return Automaton(ranked, advance, stay, initial, accepting)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``, overwriting those columns if present.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path
    runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Each row is classified independently.
    """
    automaton = compile_rules(rules)
    url = clean_text(url_column)
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _URL_PATTERN, 2)
    outcomes = as_struct(
        rule=pa.array([*(rule.pattern for rule in automaton.rules), None], pa.string()),
        verdict=pa.array([*(rule.verdict for rule in automaton.rules), default]),
    )
    batch_size = max(1, _STATE_WORDS_PER_BATCH // len(automaton.initial))
    match_udf = batched_udf(
        partial(_match_rules, automaton, outcomes),
        "rule string, verdict string",
        max_rows=batch_size,
    )
    result = match_udf(concat(lit("."), host, lit(_HOST_END), path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": result["rule"],
            "verdict": result["verdict"],
        }
    )


def _to_glob(pattern: str) -> bytes:
    host, slash, path = pattern.partition("/")
    return f"*.{host.translate(_LOWER_CASE)}{_HOST_END}{slash}{path}*".encode()


def _match_rules(automaton: Automaton, outcomes: pa.Array, urls: pa.Array) -> pa.Array:
    accepted = _run_automaton(automaton, urls) & automaton.accepting
    word = (accepted != 0).argmax(1)
    bits = accepted[np.arange(len(urls)), word]
    rules_per_word = np.bitwise_count(automaton.accepting).astype(np.int64)
    rank_in_word = np.bitwise_count(automaton.accepting[word] & ~bits & (bits - 1))
    rule_index = (np.cumsum(rules_per_word) - rules_per_word)[word] + rank_in_word
    return outcomes.take(np.where(bits != 0, rule_index, len(automaton.rules)))


def _run_automaton(automaton: Automaton, urls: pa.Array) -> np.ndarray:
    """Scan all URLs in lockstep and return their final states. A URL exits early once all rules are resolved."""
    data, offsets = flatten_bytes(urls)
    final_states = np.tile(automaton.initial, (len(urls), 1))
    active_rows = np.arange(len(urls))
    position = offsets[:-1]
    state = final_states.copy()
    while len(active_rows):
        for _ in range(
            min(_STEPS_BETWEEN_CHECKS, (offsets[active_rows + 1] - position).min())
        ):
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            byte, position = data[position], position + 1
            state = shifted & automaton.advance[byte] | state & automaton.stay[byte]
        is_active = (position < offsets[active_rows + 1]) & (
            state & ~automaton.accepting
        ).any(1)
        final_states[active_rows[~is_active]] = state[~is_active]
        active_rows = active_rows[is_active]
        position = position[is_active]
        state = state[is_active]
    return final_states
