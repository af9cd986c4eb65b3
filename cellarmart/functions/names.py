"""Column naming rules for the mart: ``wineid`` becomes ``WineID`` and ``avg_rating`` becomes ``Avg_Rating``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    upper,
    when,
)

from cellarmart.schemas import EXTRACTS


@dataclass(frozen=True)
class NamingRule:
    """A naming rule that applies optional title-casing, then suffix casing, then exact-match renames."""

    capitalise: bool = True
    endings: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)

    def of_name(self, name: str) -> str:
        """Apply the rule to a single column name."""
        if self.capitalise:
            name = name.title()
        for suffix in self.endings:
            if name.endswith(suffix.lower()):
                name = name[: -len(suffix)] + suffix
        return self.renames.get(name, name)

    def of_values(self, names: Column) -> Column:
        """Apply the rule to a column whose values are names."""
        if self.capitalise:
            tokens = regexp_extract_all(names, lit(r"\p{L}+|\P{L}+"), 0)
            names = array_join(transform(tokens, _capitalise), "")
        for suffix in self.endings:
            names = regexp_replace(names, rf"{suffix.lower()}\z", suffix)
        for old, new in self.renames.items():
            names = regexp_replace(names, rf"\A{old}\z", new)
        return names


def _capitalise(word: Column) -> Column:
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


# Rules that map each extract's field names to the column names expected by the mart's consumers.
NAMING_RULES = {
    "wine": NamingRule(
        endings=("ID", "Name"), renames={"Abv": "ABV", "Url": "wine_url"}
    ),
    "wineries": NamingRule(endings=("ID", "Name")),
    "ratings": NamingRule(endings=("ID",)),
    "harmonizer": NamingRule(
        capitalise=False, renames={"snacks": "Harmonize", "url": "harmonize_url"}
    ),
}


def with_mart_names(extract: DataFrame, endpoint: str) -> DataFrame:
    """Rename an extract's declared columns to their mart names."""
    return extract.withColumnsRenamed(
        {
            name: NAMING_RULES[endpoint].of_name(name)
            for name in EXTRACTS[endpoint].columns
        }
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase a mart table's column names to match the convention used in reports."""
    return df.toDF(*map(str.lower, df.columns))


def mart_name(endpoint: Column, field_name: Column) -> Column:
    """Map an extract field name to its mart column name. Fields of unknown endpoints are left unchanged."""
    renamed = (
        when(endpoint == name, rule.of_values(field_name))
        for name, rule in NAMING_RULES.items()
    )
    return coalesce(*renamed, field_name)
