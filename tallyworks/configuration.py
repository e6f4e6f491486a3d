"""Deployment configuration and TOML loading."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import TypeVar

from tallyworks.retail.settings import RetailSettings
from tallyworks.school.settings import SchoolSettings
from tallyworks.sources.delimited import CSV, TSV, FileLayout

T = TypeVar("T")


@dataclass(frozen=True)
class Configuration:
    """Deployment settings. Each field maps to a TOML table, and omitted settings keep their defaults."""

    retail: RetailSettings = RetailSettings()
    school: SchoolSettings = SchoolSettings()
    retail_files: FileLayout = TSV
    school_files: FileLayout = CSV
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "Configuration":
        """Load a local TOML file. Raise ``ValueError`` for unknown keys or values of the wrong type."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8")), "settings"
        )


def _apply_overrides(defaults: T, overrides: Mapping[str, object], section: str) -> T:
    """Return a copy of the dataclass ``defaults`` with ``overrides`` applied recursively."""
    field_types = {
        setting.name: getattr(setting.type, "__origin__", setting.type)
        for setting in fields(defaults)
    }
    changes = {}
    for key, value in overrides.items():
        if key not in field_types:
            raise ValueError(f"{section} has no setting {key}")
        if is_dataclass(field_types[key]) and isinstance(value, Mapping):
            value = _apply_overrides(getattr(defaults, key), value, f"{section}.{key}")
        changes[key] = tuple(value) if isinstance(value, list) else value
        if not isinstance(changes[key], field_types[key]):
            raise ValueError(f"{section}.{key} cannot be {value!r}")
    return replace(defaults, **changes)
