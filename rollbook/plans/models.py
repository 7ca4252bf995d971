"""Table definitions and dependency graph for the fifteen warehouse models."""

from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, unhex

from rollbook.config import Config
from rollbook.config.settings import BuildSettings
from rollbook.errors import RequestError
from rollbook.operators.trust import TrustedRowFilter
from rollbook.plans import dimensions, facts, run_marts, student_marts
from rollbook.plans.student_marts import SOURCE_IDS
from rollbook.plans.versions import get_latest_versions
from rollbook.storage import tables
from rollbook.storage.batch import WriteBatch
from rollbook.storage.scratch import Scratch
from rollbook.storage.store import Store
from rollbook.storage.tables import Table

DIMENSIONS = (
    Table("dim_academic_year", ("academic_year_key",)),
    Table("dim_date", ("date_key",)),
    Table("dim_district", ("district_key",)),
    Table("dim_school", ("school_key",)),
    Table("dim_source_system", ("source_system_key",)),
    Table("dim_student", ("student_key",)),
)
FACTS = (
    Table(
        "fact_daily_attendance",
        ("daily_attendance_key",),
        partition=tables.ATTENDANCE_WEEK_SQL,
    ),
    Table("fact_enrollment", ("enrollment_key",)),
    Table("fact_assessment", ("assessment_key",)),
)
MARTS = (
    Table("mart_quality_scorecard", ("run_id",)),
    Table("mart_run_health", ("run_id",)),
    Table("mart_reporting_readiness", ("run_id",)),
    Table("mart_enrollment_trends", student_marts.GRAIN),
    Table("mart_attendance_summary", student_marts.GRAIN),
    Table("mart_chronic_absenteeism", student_marts.GRAIN),
)
LAYERS = {"dimension": DIMENSIONS, "fact": FACTS, "mart": MARTS}
MODEL_TABLES = {table.name: table for layer in LAYERS.values() for table in layer}

# Expensive intermediate steps, mapped to the models that depend on them.
SHARED_STEPS = {
    "footprint": [table.name for table in DIMENSIONS if table.name != "dim_student"],
    "group_attendance": ["mart_attendance_summary", "mart_chronic_absenteeism"],
}


class ModelSource(Protocol):
    """A lookup of DataFrames by name, such as derived models, stored models or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def load_trusted_row_filter(
    store: Store | WriteBatch, before: datetime | None = None
) -> TrustedRowFilter:
    """Build the trusted row filter from the store's audit and quarantine tables.

    If ``before`` is given, use only the runs, validations and rejections that precede it.
    """

    def read_history(table: Table, time_column: str) -> DataFrame:
        df = store.read(table)
        return df.filter(col(time_column) < before) if before else df

    return TrustedRowFilter.from_audit(
        store.read(tables.SOURCE_FILES),
        read_history(tables.LOAD_RUNS, "started_at"),
        read_history(tables.QUALITY_RUNS, "started_at"),
        read_history(tables.REJECTED_RECORDS, "detected_at"),
        store.read(tables.QUALITY_RULES),
    )


class StoredModels:
    """Read access to the models that a build has written to a store."""

    def __init__(self, store: Store | WriteBatch):
        self._store = store

    def __getitem__(self, name: str) -> DataFrame:
        if name == "enrollment_periods":
            return facts.with_school_year(
                self["fact_enrollment"], self["dim_academic_year"]
            )
        if name not in MODEL_TABLES:
            raise RequestError(f"there is no model {name!r}")
        return self._store.read(MODEL_TABLES[name])


class Models:
    """The models as lazy DataFrames over a store's staging and audit tables.

    Each is planned end to end from staging on first access, so Spark reads only what it needs.
    """

    def __init__(
        self,
        source: Store | WriteBatch,
        config: Config,
        settings: BuildSettings,
        **overrides: object,
    ):
        self.source = source
        self.config = config
        self.settings = settings
        self._given = overrides
        vars(self).update(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def using(self, **overrides: object) -> Self:
        """Return a copy with the named models overridden, e.g. by tables read from storage."""
        return type(self)(
            self.source, self.config, self.settings, **self._given | overrides
        )

    def on_stored_facts(self, warehouse: Store | WriteBatch) -> "Models":
        """Return models derived from the fact tables stored in ``warehouse``."""
        overrides = self._given | {"stored": StoredModels(warehouse)}
        return _StoredFactModels(self.source, self.config, self.settings, **overrides)

    def keeping(self, scratch: Scratch, *names: str) -> Self:
        """Return a copy with the named shared steps eagerly materialized to avoid recomputation."""
        materialized = scratch.keep_each(self[name] for name in names)
        return self.using(**dict(zip(names, materialized)))

    def keeping_gate(self, scratch: Scratch) -> Self:
        """Return a copy with the trusted row filter's lookup tables eagerly materialized."""
        runs, blocks = scratch.keep_each([self.gate.passed_runs, self.gate.held_blocks])
        return self.using(gate=replace(self.gate, passed_runs=runs, held_blocks=blocks))

    def staged(self, dataset: str) -> DataFrame:
        """Return all staged rows of a dataset, trusted or not."""
        return self.source.read(tables.staged(self.config.feed(dataset)))

    def trusted(self, dataset: str) -> DataFrame:
        """Return all trusted rows of a dataset, including superseded versions."""
        return self.gate.admit(self.staged(dataset))

    def newest(self, dataset: str) -> DataFrame:
        """Return the latest trusted version of each record."""
        return get_latest_versions(self.trusted(dataset), self.config.feed(dataset))

    @cached_property
    def datasets(self) -> dict[str, DataFrame]:
        return {feed.dataset: self.staged(feed.dataset) for feed in self.config.feeds}

    @cached_property
    def gate(self) -> TrustedRowFilter:
        return load_trusted_row_filter(self.source)

    @cached_property
    def footprint(self) -> DataFrame:
        return dimensions.footprint(self.datasets, self.gate)

    @cached_property
    def dim_academic_year(self) -> DataFrame:
        return dimensions.build_dim_academic_year(self.footprint)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.footprint)

    @cached_property
    def dim_district(self) -> DataFrame:
        return dimensions.build_dim_district(self.footprint)

    @cached_property
    def dim_school(self) -> DataFrame:
        return dimensions.build_dim_school(self.footprint)

    @cached_property
    def dim_source_system(self) -> DataFrame:
        return dimensions.source_systems(
            self.footprint, self.source.read(tables.SOURCE_SYSTEMS)
        )

    @cached_property
    def dim_student(self) -> DataFrame:
        return dimensions.build_dim_student(self.newest("students"), self.settings.salt)

    @cached_property
    def enrollment_periods(self) -> DataFrame:
        return facts.enrollment_periods(self.newest("enrollments"), self.settings.salt)

    @cached_property
    def fact_enrollment(self) -> DataFrame:
        return self.enrollment_periods.drop("school_year")

    @cached_property
    def fact_daily_attendance(self) -> DataFrame:
        return facts.build_fact_daily_attendance(
            self.newest("attendance"), self.settings.salt
        )

    @cached_property
    def fact_assessment(self) -> DataFrame:
        return facts.build_fact_assessment(
            self.newest("assessments"), self.settings.salt
        )

    @cached_property
    def _enrolled_source_marks(self) -> DataFrame:
        """Attendance records within enrollment periods, keyed by source IDs.

        Source IDs are much smaller than surrogate keys. A single shuffle by student and school
        serves deduplication, the enrollment join and aggregation. Validation rules allow a trusted
        file only one record per student per day, which bounds the size of each group.
        """
        repartitioned = self.trusted("attendance").repartition(
            "student_id", "school_id"
        )
        attendance = get_latest_versions(repartitioned, self.config.feed("attendance"))
        periods = self.newest("enrollments").withColumnRenamed(
            "academic_year", "school_year"
        )
        return student_marts.enrolled_marks(attendance, periods, SOURCE_IDS)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.select("*", *facts.build_dimension_keys(self.settings.salt)).drop(
            *SOURCE_IDS
        )

    @cached_property
    def enrolled_marks(self) -> DataFrame:
        return self._keyed(self._enrolled_source_marks)

    @cached_property
    def student_attendance(self) -> DataFrame:
        attendance = self._enrolled_source_marks
        threshold = self.settings.chronic_absence_threshold
        return self._keyed(
            student_marts.student_attendance(attendance, threshold, SOURCE_IDS)
        )

    @cached_property
    def group_attendance(self) -> DataFrame:
        return student_marts.group_attendance(self.student_attendance)

    @cached_property
    def mart_attendance_summary(self) -> DataFrame:
        return student_marts.build_attendance_summary(
            self.group_attendance, self.settings.as_of
        )

    @cached_property
    def mart_chronic_absenteeism(self) -> DataFrame:
        return student_marts.build_chronic_absenteeism(
            self.group_attendance,
            self.settings.chronic_absence_threshold,
            self.settings.as_of,
        )

    @cached_property
    def mart_enrollment_trends(self) -> DataFrame:
        return student_marts.build_enrollment_trends(
            self.enrollment_periods, self.settings.as_of
        )

    @cached_property
    def mart_quality_scorecard(self) -> DataFrame:
        audit_dfs = map(
            self.source.read,
            (tables.LOAD_RUNS, tables.QUALITY_RUNS, tables.RULE_RESULTS),
        )
        return run_marts.build_quality_scorecard(*audit_dfs, self.settings.as_of)

    @cached_property
    def mart_run_health(self) -> DataFrame:
        audit_dfs = map(self.source.read, (tables.LOAD_RUNS, tables.SOURCE_FILES))
        return run_marts.build_run_health(*audit_dfs, self.settings.as_of)

    @cached_property
    def mart_reporting_readiness(self) -> DataFrame:
        return run_marts.build_reporting_readiness(
            self.mart_run_health,
            self.mart_quality_scorecard,
            self.fact_assessment,
            self.settings.freshness_sla_hours,
        )


class _StoredFactModels(Models):
    stored: StoredModels

    @cached_property
    def enrollment_periods(self) -> DataFrame:
        return self.stored["enrollment_periods"]

    @cached_property
    def fact_daily_attendance(self) -> DataFrame:
        return self.stored["fact_daily_attendance"]

    @cached_property
    def fact_assessment(self) -> DataFrame:
        return self.stored["fact_assessment"]

    @cached_property
    def enrolled_marks(self) -> DataFrame:
        return student_marts.enrolled_marks(
            self.fact_daily_attendance, self.enrollment_periods
        )

    @cached_property
    def student_attendance(self) -> DataFrame:
        """Attendance totals per student. Keys dominate shuffle size, so are joined as binary."""
        threshold = self.settings.chronic_absence_threshold
        binary_keys = {key: unhex(key) for key in student_marts.SURROGATE_KEYS}
        attendance = student_marts.enrolled_marks(
            self.fact_daily_attendance.withColumns(binary_keys),
            self.enrollment_periods.withColumns(binary_keys),
        )
        totals = student_marts.student_attendance(attendance, threshold)
        return totals.withColumns(
            {key: lower(F.hex(key)) for key in student_marts.SURROGATE_KEYS}
        )
