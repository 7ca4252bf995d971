"""Load the four configuration files and validate that they are mutually consistent."""

import tomllib
from dataclasses import dataclass
from functools import cache
from importlib import resources
from pathlib import Path

from rollbook.config.feeds import Feed, Sources
from rollbook.config.metrics import MetricCatalog
from rollbook.config.privacy import PrivacyPolicy
from rollbook.config.rules import RUN_SCOPE, Rule, RuleSet
from rollbook.config.strict import build, require_distinct, require_known
from rollbook.errors import ConfigError


@dataclass(frozen=True)
class Config:
    """The complete configuration, validated on construction."""

    sources: Sources
    quality: RuleSet
    privacy: PrivacyPolicy
    metrics: MetricCatalog

    def __post_init__(self):
        for rule in self.quality.rules:
            if rule.dataset != RUN_SCOPE:
                for dataset, referenced_fields in rule.check.reads(rule.dataset):
                    fields = self.feed(dataset).field_names
                    require_known(
                        referenced_fields,
                        fields,
                        f"{rule.code} names fields that {dataset} lacks",
                    )
        governed_metrics = [
            metric for subject in self.metrics.subjects for metric in subject.governed
        ]
        require_distinct(
            (entry.name for entry in [*self.feeds, *governed_metrics]), "catalog names"
        )
        fields = [field for feed in self.feeds for field in feed.fields]
        require_known(
            (
                field.name
                for field in fields
                if field.sensitivity == "direct_identifier"
            ),
            self.privacy.direct_identifiers,
            "the privacy policy omits direct identifiers",
        )

    @property
    def feeds(self) -> tuple[Feed, ...]:
        return self.sources.feeds

    @property
    def rules(self) -> list[Rule]:
        """The enabled rules."""
        return [rule for rule in self.quality.rules if rule.enabled]

    def feed(self, dataset: str) -> Feed:
        """Return the feed that populates ``dataset``."""
        for feed in self.feeds:
            if feed.dataset == dataset:
                return feed
        raise ConfigError(f"no feed fills dataset {dataset!r}")

    def rule(self, code: str) -> Rule:
        """Return the rule with the given code, even if it is disabled."""
        for rule in self.quality.rules:
            if rule.code == code:
                return rule
        raise ConfigError(f"there is no rule {code!r}")


def load_config(config_dir: str | Path | None = None) -> Config:
    """Load the configuration. Files in ``config_dir`` replace the defaults of the same name."""
    if config_dir and not Path(config_dir).is_dir():
        raise ConfigError(f"configuration folder {config_dir} does not exist")

    def load_file[T](config_class: type[T], filename: str) -> T:
        path = resources.files(__package__) / "defaults" / filename
        if config_dir and Path(config_dir, filename).exists():
            path = Path(config_dir, filename)
        try:
            return build(
                config_class, tomllib.loads(path.read_text(encoding="utf-8")), filename
            )
        except tomllib.TOMLDecodeError as error:
            raise ConfigError(f"{filename} is not valid TOML: {error}") from error

    return Config(
        load_file(Sources, "feeds.toml"),
        load_file(RuleSet, "rules.toml"),
        load_file(PrivacyPolicy, "privacy.toml"),
        load_file(MetricCatalog, "metrics.toml"),
    )


@cache
def default_config() -> Config:
    """Return the packaged default configuration."""
    return load_config()
