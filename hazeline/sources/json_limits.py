"""Fallback parser for well-formed JSON that the JVM parser rejects.

The JVM parser rejects a whole document for a duplicate key, an oversized number, key or string, or
excessive nesting. This module re-serializes such arrays with short placeholders for the offending parts.
Neither the placeholders nor the parts they replace are valid as fields of a reading.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa

MAX_DEPTH = 250
MAX_NUMBER_CHARS = 1000
MAX_KEY_CHARS = 10_000
MAX_STRING_CHARS = 1_000_000

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


class _RawJson(str):
    """Already serialized JSON, as opposed to a decoded JSON string value."""


def elements_within_limits(bodies: pa.Array) -> pa.Array:
    """Return each body's elements as JSON strings, or null if the body is null or not one well-formed array."""
    return pa.array(
        map(_parse_elements, bodies.cast(pa.large_binary()).to_pylist()),
        pa.list_(pa.string()),
    )


def _parse_elements(body: bytes | None) -> list[str] | None:
    if body is None or not (
        body.lstrip().startswith(b"[") and body.rstrip().endswith(b"]")
    ):
        return None
    try:
        return [
            _write(element)
            for element in _parse_strict(
                _prune_deep_nesting(body.decode(errors="replace"))
            )
        ]
    except ValueError:
        return None


def _prune_deep_nesting(text: str) -> str:
    """Separately validate each subtree nested at a multiple of `MAX_DEPTH` and replace it with an empty array."""
    parts_stack, depth, cursor = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth % MAX_DEPTH == 0:
                parts_stack[-1] += [text[cursor : token.start()], "[]"]
                parts_stack.append([])
                cursor = token.start()
        elif token[0] in "]}":
            if depth == 0:
                raise ValueError("a bracket closes nothing")
            if depth % MAX_DEPTH == 0:
                _parse_strict("".join(parts_stack.pop()) + text[cursor : token.end()])
                cursor = token.end()
            depth -= 1
    if depth:
        raise ValueError("a bracket is never closed")
    return "".join(parts_stack[0]) + text[cursor:]


def _parse_strict(text: str) -> object:
    """Parse strict JSON, re-serializing numbers and objects as they are read. `int` rejects NaN and Infinity."""
    return json.loads(
        text,
        object_pairs_hook=_serialize_object,
        parse_int=_serialize_number,
        parse_float=_serialize_number,
        parse_constant=int,
    )


def _serialize_number(text: str) -> _RawJson:
    return _RawJson(text if len(text) <= MAX_NUMBER_CHARS else _make_placeholder(text))


def _serialize_object(pairs: list[tuple[str, object]]) -> _RawJson:
    members = {key[:MAX_KEY_CHARS]: value for key, value in pairs}
    return _RawJson(
        "{"
        + ",".join(
            f"{json.dumps(key)}:{_write(value)}" for key, value in members.items()
        )
        + "}"
    )


def _write(value: object) -> str:
    if isinstance(value, _RawJson):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    return (
        _make_placeholder(value)
        if isinstance(value, str) and len(value) > MAX_STRING_CHARS
        else json.dumps(value)
    )


def _make_placeholder(text: str) -> str:
    return json.dumps([f"{text[:100]}... ({len(text)} characters)"])
