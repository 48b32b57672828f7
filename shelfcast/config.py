"""Job configuration: CSV layout, cleaning rules, time-based splits and model settings."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from shelfcast.schema import (
    ENGLISH_HEADERS,
    PORTUGUESE_HEADERS,
    PORTUGUESE_REPORT_HEADERS,
    SALES_COLUMNS,
)

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"

_HEADERS_BY_LANGUAGE = {"en": ENGLISH_HEADERS, "pt": PORTUGUESE_HEADERS}


@dataclass(frozen=True)
class CsvLayout:
    """Column names and format options for a retailer's CSV files.

    `multi_line` lets quoted fields span lines. Such files are not splittable, so those exports
    should come in many files. `single_file` writes the forecasts to one file from a single task,
    so it only suits small outputs. With `own_names`, the clean table and the reports also use the
    retailer's column names.
    """

    language: str = "en"
    renamed: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False
    single_file: bool = False
    own_names: bool = False

    def __post_init__(self) -> None:
        if self.language not in _HEADERS_BY_LANGUAGE:
            raise ValueError(
                f"language must be one of: {', '.join(_HEADERS_BY_LANGUAGE)}"
            )

    @property
    def headers(self) -> dict[str, str]:
        """The CSV header for each column: the language default, unless overridden in `renamed`."""
        return {**_HEADERS_BY_LANGUAGE[self.language], **self.renamed}

    @property
    def table_columns(self) -> list[str]:
        """The column names of the clean sales table, in schema order."""
        return [
            self.headers[name] if self.own_names else name for name in SALES_COLUMNS
        ]

    def report_header(self, report: str, columns: Sequence[str]) -> list[str]:
        """Return the output column names for a standard report."""
        if not self.own_names:
            return list(columns)
        metric_headers = (
            PORTUGUESE_REPORT_HEADERS[report] if self.language == "pt" else {}
        )
        return [{**self.headers, **metric_headers}.get(name, name) for name in columns]


@dataclass(frozen=True)
class CleaningRules:
    """Date formats, promotion flag values and missing-value sentinels used in store exports."""

    date_formats: Sequence[str] = (ISO_DATE, DAY_FIRST_DATE)
    promo_yes: Sequence[str] = ("1", "sim")
    promo_no: Sequence[str] = ("0", "nao")
    sentinels: Mapping[str, float] = field(
        default_factory=lambda: {"price": -99.0, "stock": 9999.0}
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its end on {self.last}"
            )


@dataclass(frozen=True)
class Splits:
    """Date ranges of the train, validation and test splits."""

    train: Period = Period(date(2024, 1, 1), date(2025, 12, 31))
    validation: Period = Period(date(2026, 1, 1), date(2026, 6, 30))
    test: Period = Period(date(2026, 7, 1), date(2026, 12, 31))

    def __post_init__(self) -> None:
        if (
            self.train.last >= self.validation.first
            or self.validation.last >= self.test.first
        ):
            raise ValueError(
                "train, validation and test must follow each other without overlap"
            )


@dataclass(frozen=True)
class FeatureSpec:
    """Model features in vector order: numeric measures, categorical labels, small integer codes.

    Revenue is excluded because it leaks the target (units), and category because it is determined
    by the product.
    """

    measures: tuple[str, ...] = ("price", "stock", "temperature", "ma_7", "ma_28")
    labels: tuple[str, ...] = ("store", "product")
    codes: tuple[str, ...] = ("promo", "month", "weekday", "is_weekend")

    @property
    def columns(self) -> list[str]:
        return [*self.measures, *self.labels, *self.codes]

    def without(self, *excluded: str) -> "FeatureSpec":
        groups = (self.measures, self.labels, self.codes)
        return FeatureSpec(
            *[tuple(name for name in group if name not in excluded) for group in groups]
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `max_depth` bounds the node count regardless of the data. Each split considers
    `inputs_per_split` features, or all of them if unset. Continuous features are discretized into
    at most `bins` bins.
    """

    trees: int = 300
    max_depth: int = 12
    seed: int = 42
    min_leaf_rows: int = 20
    inputs_per_split: int | None = None
    bins: int = 32

    def __post_init__(self) -> None:
        if self.trees < 1 or self.max_depth < 1:
            raise ValueError("a forest needs at least one tree and one level")
        if self.min_leaf_rows < 1 or self.bins < 2:
            raise ValueError("a forest needs at least one row per leaf and two bins")
        if self.inputs_per_split is not None and self.inputs_per_split < 1:
            raise ValueError("a split must try at least one input")


DEFAULT_LAYOUT = CsvLayout()
DEFAULT_RULES = CleaningRules()
DEFAULT_SPLITS = Splits()
DEFAULT_FEATURES = FeatureSpec()
DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class Settings:
    """All configuration that affects job results."""

    layout: CsvLayout = DEFAULT_LAYOUT
    rules: CleaningRules = DEFAULT_RULES
    splits: Splits = DEFAULT_SPLITS
    forest: ForestSettings = DEFAULT_FOREST

    @staticmethod
    def from_toml(text: str) -> "Settings":
        """Parse TOML with one section per field.

        Omitted settings keep their defaults. Each split is a pair of start and end dates.
        """
        sections = tomllib.loads(text)
        periods = {
            name: Period(*bounds) for name, bounds in sections.pop("splits", {}).items()
        }
        settings = Settings(
            CsvLayout(**sections.pop("layout", {})),
            CleaningRules(**sections.pop("rules", {})),
            Splits(**periods),
            ForestSettings(**sections.pop("forest", {})),
        )
        if sections:
            raise ValueError(f"unknown settings: {', '.join(sections)}")
        return settings


DEFAULT_SETTINGS = Settings()
