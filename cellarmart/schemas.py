"""Declared columns, types and constraints of every table that is read or published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in Unicode code points."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key that references the key column of the same name in ``parent``."""

    column: str
    parent: TableSpec
    problem: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns with an optional primary key and an optional foreign key."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    foreign_key: ForeignKey | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def incoming(self) -> TableSpec:
        """The spec for unvalidated submissions awaiting ingestion into this table."""
        metadata_fields = (Field("arrivalid", ID), Field("received_at", TIME))
        return TableSpec(
            f"incoming_{self.name}",
            metadata_fields + self.fields,
            "arrivalid",
            self.foreign_key,
        )


# Source database tables.

WINERIES = TableSpec(
    "wineries",
    (Field("wineryid", ID), Field("wineryname", TEXT, 255), Field("website", TEXT, 90)),
    key="wineryid",
)
WINES = TableSpec(
    "wines",
    (
        Field("wineid", ID),
        Field("winename", TEXT, 69),
        Field("type", TEXT, 12),
        Field("elaborate", TEXT, 33),
        Field("grapes", TEXT),
        Field("abv", NUMBER),
        Field("body", TEXT, 17),
        Field("acidity", TEXT, 6),
        Field("vintages", TEXT),
        Field("harmonize", TEXT),
        Field("wineryid", ID),
        Field("code", TEXT, 2),
        Field("country", TEXT, 14),
        Field("regionid", ID),
        Field("regionname", TEXT, 68),
        Field("url", TEXT, 31),
    ),
    key="wineid",
    foreign_key=ForeignKey("wineryid", WINERIES, "unknown_winery"),
)
RATINGS = TableSpec(
    "ratings",
    (
        Field("ratingid", ID),
        Field("userid", ID),
        Field("wineid", ID),
        Field("vintage", TEXT, 255),
        Field("rating", NUMBER),
        Field("date", TIME),
    ),
    key="ratingid",
    foreign_key=ForeignKey("wineid", WINES, "unknown_wine"),
)
PICTURES = TableSpec(
    "pairing_pictures",
    (Field("snacks", TEXT, 16), Field("url", TEXT, 31)),
    key="snacks",
)

# In dependency order: parent tables precede the tables that reference them.
SOURCE_TABLES = (WINERIES, WINES, RATINGS, PICTURES)
SUBMITTED_TABLES = (WINERIES, WINES, RATINGS)

# Wine columns that hold a list serialized as a string. ``harmonize`` lists a wine's food pairings.
LIST_COLUMNS = ("grapes", "harmonize", "vintages")

# The four JSON extracts, keyed by endpoint name.

MEAN_RATINGS = TableSpec(
    "mean_ratings", (Field("avg_rating", NUMBER), Field("wineid", ID)), key="wineid"
)
EXTRACTS = {
    "wine": WINES,
    "wineries": WINERIES,
    "ratings": MEAN_RATINGS,
    "harmonizer": PICTURES,
}

# The star schema. ``joined`` is the bridge table linking a wine to its region, winery and foods.

MART = {
    "wines": TableSpec(
        "wines_table",
        (
            Field("ABV", NUMBER, required=True),
            Field("Acidity", TEXT, required=True),
            Field("Body", TEXT, required=True),
            Field("Country", TEXT, required=True),
            Field("Elaborate", TEXT, required=True),
            Field("Type", TEXT, required=True),
            Field("wine_url", TEXT),
            Field("Vintages", TEXT),
            Field("WineID", ID, required=True),
            Field("WineName", TEXT, required=True),
            Field("Avg_Rating", NUMBER, required=True),
        ),
    ),
    "wineries": TableSpec(
        "wineries_table",
        (
            Field("WineryID", ID, required=True),
            Field("WineryName", TEXT, required=True),
        ),
    ),
    "regions": TableSpec(
        "regions_table",
        (
            Field("RegionID", ID, required=True),
            Field("RegionName", TEXT, required=True),
        ),
    ),
    "harmonize": TableSpec(
        "harmonize_table",
        (
            Field("HarmonizeID", ID, required=True),
            Field("Harmonize", TEXT, required=True),
            Field("harmonize_url", TEXT),
        ),
    ),
    "joined": TableSpec(
        "joined_table",
        (
            Field("WineID", ID, required=True),
            Field("RegionID", ID, required=True),
            Field("WineryID", ID, required=True),
            Field("HarmonizeID", ID, required=True),
        ),
    ),
}

# ``wines_table`` is only a staging table; wines are published to this table, clustered by these columns.
CLUSTERED_WINES = TableSpec("wines_table_clustered", MART["wines"].fields, key="WineID")
WINE_CLUSTERING = ("Type", "Country")
PUBLISHED = {**MART, "wines": CLUSTERED_WINES}

# Starting value for surrogate key sequences.
FIRST_SURROGATE_KEY = 1_000_001

# Loader input files and dashboard usage logs.

BULK_LINES = TableSpec(
    "bulk_lines",
    (
        Field("lineid", ID),
        Field("file_name", TEXT),
        Field("table_name", TEXT),
        Field("line_no", ID),
        Field("line", TEXT),
    ),
    key="lineid",
)
EXTRACT_PAGES = TableSpec(
    "extract_pages",
    (
        Field("pageid", ID),
        Field("fetched_at", TIME),
        Field("endpoint", TEXT),
        Field("payload", TEXT),
    ),
    key="pageid",
)

# The dashboard's three filters, and the six columns it uses to identify a wine card.
FACETS = ("country", "type", "pairing")
CARD_COLUMNS = ("wine_url", "winename", "regionname", "acidity", "type", "country")

FACET_REQUESTS = TableSpec(
    "facet_requests",
    (
        Field("requestid", ID),
        Field("requested_at", TIME),
        *(Field(name, TEXT) for name in FACETS),
    ),
    key="requestid",
)
CARD_PICKS = TableSpec(
    "card_picks",
    (
        Field("pickid", ID),
        Field("picked_at", TIME),
        *(Field(name, TEXT) for name in ("kind", *CARD_COLUMNS)),
    ),
    key="pickid",
)
