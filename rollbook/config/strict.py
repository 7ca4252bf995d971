"""Deserialize parsed TOML or JSON into dataclasses, rejecting unknown keys and invalid types."""

import dataclasses
import math
import types
import typing
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any, Literal

from rollbook.errors import ConfigError


def require(condition: object, message: str) -> None:
    """Raise ``ConfigError`` with ``message`` if ``condition`` is falsy."""
    if not condition:
        raise ConfigError(message)


def require_distinct(values: Iterable[str], label: str) -> None:
    duplicates = sorted(value for value, count in Counter(values).items() if count > 1)
    require(not duplicates, f"{label} used more than once: {duplicates}")


def require_known(
    values: Iterable[str], known_values: Iterable[str], message: str
) -> None:
    unknown_values = sorted(set(values) - set(known_values))
    require(not unknown_values, f"{message}: {unknown_values}")


def build[T](kind: type[T], values: object, key_path: str) -> T:
    """Validate ``values`` and build the dataclass ``kind``. Errors are reported at ``key_path``."""
    require(isinstance(values, Mapping), f"{key_path} must be a table of settings")
    hints = typing.get_type_hints(kind)
    required_fields = [
        f.name for f in dataclasses.fields(kind) if f.default is dataclasses.MISSING
    ]
    require_known(values, hints, f"{key_path} has unknown settings")
    require_known(required_fields, values, f"{key_path} lacks settings")
    return kind(
        **{
            key: _validate_value(hints[key], values[key], f"{key_path}.{key}")
            for key in values
        }
    )


def _validate_value(hint: Any, value: Any, key_path: str) -> Any:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if dataclasses.is_dataclass(hint):
        return build(hint, value, key_path)
    if origin is types.UnionType:
        return None if value is None else _validate_value(type_args[0], value, key_path)
    if origin is tuple:
        require(
            isinstance(value, list | tuple) and value,
            f"{key_path} must be a non-empty list",
        )
        return tuple(
            _validate_value(type_args[0], item, f"{key_path}[{i}]")
            for i, item in enumerate(value)
        )
    if origin is Literal:
        require(value in type_args, f"{key_path} must be one of {list(type_args)}")
    elif hint is float:
        require(
            type(value) in (int, float) and math.isfinite(value),
            f"{key_path} must be a number",
        )
    elif hint is str:
        require(
            isinstance(value, str) and value.strip(),
            f"{key_path} must be non-empty text",
        )
    else:
        require(type(value) is hint, f"{key_path} must be of type {hint.__name__}")
    return value
