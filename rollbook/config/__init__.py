"""Feeds, quality rules, metrics and the privacy policy, read from TOML and validated on load."""

from rollbook.config.bundle import Config, default_config, load_config

__all__ = ["Config", "default_config", "load_config"]
