"""Export settings, defined in code or loaded from a TOML file."""

import os
import re
import tomllib
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from shelfmetrics.functions.times import as_utc
from shelfmetrics.plans.sql_definitions import StoredDefinitions
from shelfmetrics.sources.database import Database
from shelfmetrics.sources.tables import SourceTables, open_tables
from shelfmetrics.sources.warehouse import Warehouse
from shelfmetrics.streaming.mirror import Mirror
from shelfmetrics.streaming.usage import StoredUsage


class SettingsError(ValueError):
    """Settings are missing or invalid."""


@dataclass(frozen=True, kw_only=True)
class ExportSettings:
    """Configuration for an export job.

    Attributes:
        source: A folder of Parquet tables, a JDBC source or an existing ``SourceTables``.
        archive: The folder that stores every completed run.
        state: The folder for the watermark table and the stored SQL definitions.
        branches: Comma-separated short names of the org units to export.
        include_descendants: Also export all descendants of the named units.
        every_system: Export each library system separately. Mutually exclusive with ``branches``.
        prefix: The prefix for dataset names. Each prefix has its own watermarks.
        full: Ignore the watermark and run a full export, with three years of loan history.
        compress: Write gzip files.
        literal: Preserve the quirks of legacy deliveries, and keep tabs and line breaks inside values.
        reset: Clear the watermarks of all scopes and regenerate the SQL definitions before running.
        destination: The recipient's folder, if completed runs should be delivered.
        time_zone: The library's time zone, such as ``America/Chicago``. Used for file dates, years and timestamp formatting.
        warehouse: The folder of a ``Warehouse``, whose latest snapshot is read instead of the source tables.
        mirror: The folder of a ``Mirror``, whose five tables override those of the source or warehouse.
        usage: The folder of a ``StoredUsage``, whose precomputed item and patron metrics avoid scanning the loan history.
    """

    source: str | Database | SourceTables | None = None
    archive: str = ""
    state: str = ""
    branches: str = ""
    include_descendants: bool = True
    every_system: bool = False
    prefix: str = "library"
    full: bool = False
    compress: bool = False
    literal: bool = False
    reset: bool = False
    destination: str = ""
    time_zone: str = "UTC"
    warehouse: str = ""
    mirror: str = ""
    usage: str = ""

    def validate(self) -> None:
        """Validate the settings, raising a single ``SettingsError`` that lists all errors."""
        errors = [
            f"{field.name} must be a {field.type.__name__}"
            for field in fields(self)
            if field.type in (str, bool)
            and not isinstance(getattr(self, field.name), field.type)
        ]
        required = ["source", "archive", "state", "prefix"] + (
            [] if self.every_system else ["branches"]
        )
        errors += [
            f"{name} is missing"
            for name in required
            if not str(getattr(self, name) or "").strip()
        ]
        if self.every_system and self.branches:
            errors.append("give either branches or every_system")
        if self.prefix and not re.fullmatch(r"[^\W_][\w.-]*", str(self.prefix)):
            errors.append(
                "prefix must start with a letter or digit and be usable in a file name"
            )
        try:
            ZoneInfo(str(self.time_zone))
        except (LookupError, OSError, ValueError):
            errors.append(f"time_zone {self.time_zone!r} is unknown")
        if errors:
            raise SettingsError("; ".join(errors))

    def clock(self, as_of: datetime | None = None) -> datetime:
        """Return ``as_of`` (default: now) in the library's time zone."""
        return as_utc(as_of or datetime.now(UTC)).astimezone(ZoneInfo(self.time_zone))

    def definitions(self, spark: SparkSession) -> StoredDefinitions:
        """Return the SQL definition store, located alongside the watermarks."""
        return StoredDefinitions(spark, f"{self.state}/definitions")

    def tables(self, spark: SparkSession) -> SourceTables:
        """Open the source tables, overlaid with the warehouse, mirror and usage stores if configured."""
        tables = self.source_tables(spark)
        if self.warehouse:
            snapshot = Warehouse(spark, self.warehouse).latest()
            if not snapshot.layouts:
                raise SettingsError(f"nothing was landed in {self.warehouse} yet")
            tables = snapshot.over(tables)
        if self.mirror:
            tables = Mirror(spark, self.mirror).over(tables)
        return StoredUsage(spark, self.usage).over(tables) if self.usage else tables

    def source_tables(self, spark: SparkSession) -> SourceTables:
        """Open the source tables without any overlays."""
        if isinstance(self.source, SourceTables):
            return self.source
        if isinstance(self.source, Database):
            return self.source.tables(spark)
        return open_tables(spark, self.source)


def _parse_database_config(section: dict) -> Database:
    """Parse a ``[source]`` section. ``password_variable`` names the environment variable holding the password."""
    password_env_var = section.pop("password_variable", None)
    if password_env_var:
        if password_env_var not in os.environ:
            raise SettingsError(
                f"the environment variable {password_env_var} is not set"
            )
        section["properties"] = {
            **section.get("properties", {}),
            "password": os.environ[password_env_var],
        }
    try:
        return Database(**section)
    except (TypeError, ValueError) as error:
        raise SettingsError(f"source: {error}") from None


def read_settings(path: str) -> ExportSettings:
    """Read and validate a TOML file whose keys are the attributes of ``ExportSettings``."""
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from None
    unknown_keys = sorted(
        config.keys() - {field.name for field in fields(ExportSettings)}
    )
    if unknown_keys:
        raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
    if isinstance(config.get("source"), dict):
        config["source"] = _parse_database_config(config["source"])
    settings = ExportSettings(**config)
    settings.validate()
    return settings
