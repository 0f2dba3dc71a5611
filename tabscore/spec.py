"""Column roles, defined in one ``TableSpec`` that all pipeline stages share."""

from dataclasses import dataclass, replace

from tabscore.functions.labels import LabelRule

# The numeric and categorical survey columns, in the order they appear on the form.
MEASURES = (
    "age",
    "years_experience",
    "years_location",
    "weekday_hours",
    "weekend_hours",
    "total_inventory",
    "monthly_purchases",
    "daily_sales",
    "monthly_revenue",
    "total_employees",
)
CATEGORIES = (
    "business_type",
    "location_type",
    "ownership_type",
    "education_level",
    "customer_segment",
    "payment_methods",
    "business_registration",
)

QUALIFIED = LabelRule("qualified_status", "daily_sales", 5_000)
HIGH_VALUE = LabelRule("high_value_customer", "daily_sales", 100_000, inclusive=False)

SEED = 42


@dataclass(frozen=True)
class TableSpec:
    """The roles of a table's columns. The defaults describe the survey form.

    ``keys`` identify a row and are never null. ``withheld`` lists columns that would cause target
    leakage; they are excluded from every model, as is the label's source column. ``notes`` are text
    columns that are read from uploads and passed through without validation.
    """

    keys: tuple[str, ...] = ("survey_id",)
    measures: tuple[str, ...] = MEASURES
    categories: tuple[str, ...] = CATEGORIES
    label: LabelRule = QUALIFIED
    withheld: tuple[str, ...] = ("monthly_revenue",)
    notes: tuple[str, ...] = ("response_ref",)

    @property
    def answers(self) -> tuple[str, ...]:
        return self.measures + self.categories

    def predictors(self) -> "TableSpec":
        """Return a copy whose measures and categories omit label source and withheld columns."""
        excluded = {self.label.source, *self.withheld}
        return replace(
            self,
            measures=tuple(name for name in self.measures if name not in excluded),
            categories=tuple(name for name in self.categories if name not in excluded),
        )


SURVEYS = TableSpec()
APPLICATIONS = TableSpec(keys=("application_id",))
