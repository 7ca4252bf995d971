"""Query governed metrics by name. Requests are validated before any table is read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rollbook.config.metrics import MetricCatalog, Subject
from rollbook.errors import RequestError
from rollbook.plans.models import ModelSource


def query_metrics(
    models: ModelSource,
    catalog: MetricCatalog,
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``metrics`` grouped by any subset of their allowed dimensions."""
    subject = catalog.subject_of(*metrics)
    if invalid_dims := [name for name in by if name not in subject.dimension_names]:
        allowed = ", ".join(subject.dimension_names)
        raise RequestError(
            f"{subject.name} metrics cannot be grouped by {invalid_dims}, only {allowed}"
        )
    return (
        _rows(models, subject)
        .groupBy(*by)
        .agg(*_build_metric_columns(subject, metrics))
    )


def query_metrics_cube(
    models: ModelSource, catalog: MetricCatalog, metrics: Sequence[str]
) -> DataFrame:
    """Compute ``metrics`` for every subset of their dimensions; rolled-up dimensions are null."""
    subject = catalog.subject_of(*metrics)
    return (
        _rows(models, subject)
        .cube(*subject.dimension_names)
        .agg(*_build_metric_columns(subject, metrics))
    )


def _rows(models: ModelSource, subject: Subject) -> DataFrame:
    derived_dims = {d.name: expr(d.formula) for d in subject.dimensions if d.formula}
    return models[subject.model].withColumns(derived_dims)


def _build_metric_columns(subject: Subject, names: Sequence[str]) -> list[Column]:
    formulas = {metric.name: metric.formula for metric in subject.metrics}
    return [expr(formulas[name]).alias(name) for name in names]
