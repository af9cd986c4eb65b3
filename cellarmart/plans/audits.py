"""Data quality checks for rows that would fail a load or be silently dropped from the mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    size,
    struct,
    translate,
)

from cellarmart.functions.lists import distinct_items, list_problem, parse_list
from cellarmart.functions.names import with_mart_names
from cellarmart.operators.constraints import (
    filter_not_null,
    find_key_conflicts,
    find_orphan_keys,
    find_missing_values,
    find_length_violations,
    filter_by_foreign_keys,
    find_duplicate_rows,
)
from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_with_source
from cellarmart.operators.versions import deduplicate_submissions
from cellarmart.plans.dashboard import REQUIRED_DISPLAY_COLUMNS
from cellarmart.plans.pairings import get_paired_wines, with_pairings
from cellarmart.plans.scores import compute_mean_ratings
from cellarmart.plans.star import select_rated_wines
from cellarmart.schemas import (
    LIST_COLUMNS,
    MART,
    PICTURES,
    RATINGS,
    SUBMITTED_TABLES,
    TEXT,
    WINERIES,
    WINES,
)
from cellarmart.sources.tables import TableSource


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, row count, null count and maximum string length in a single scan."""
    profiles = (
        struct(
            lit(field.name).alias("column_name"),
            lit(position).cast("long").alias("position"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            (F.max(length(field.name)) if field.dataType == TEXT else lit(None))
            .cast("long")
            .alias("max_length"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_primary_key_conflicts(source: TableSource) -> DataFrame:
    """Find primary keys that would be null or duplicated if all pending submissions were inserted."""
    conflicts = {}
    for spec in SUBMITTED_TABLES:
        pending = deduplicate_submissions(source.read(spec.incoming))
        conflicts[spec.name] = find_key_conflicts(source.read(spec), pending, spec.key)
    return union_with_source(conflicts, "table_name")


def find_foreign_key_violations(source: TableSource) -> DataFrame:
    """Find stored and submitted rows with no stored parent, and flag whether that parent is ``pending``."""
    violations = {}
    for spec in (WINES, WINES.incoming, RATINGS, RATINGS.incoming):
        column = spec.foreign_key.column
        parent = spec.foreign_key.parent
        child_rows = source.read(spec).select(spec.key, column)
        pending_keys = (
            source.read(parent.incoming)
            .select(column)
            .distinct()
            .withColumn("waits", lit(True))
        )
        orphan_keys = find_orphan_keys(child_rows, source.read(parent), column).join(
            pending_keys, column, "left"
        )
        orphan_rows = filter_by_foreign_keys(child_rows, orphan_keys, column)
        if spec.key == "arrivalid":
            orphan_rows = deduplicate_submissions(orphan_rows)
        violations[spec.name] = orphan_rows.select(
            col(spec.key).alias("row_key"),
            col(column).alias("missing_key"),
            isnotnull("waits").alias("pending"),
        )
    return union_with_source(violations, "table_name")


def find_missing_mart_values(source: TableSource) -> DataFrame:
    """Find source rows that are missing a value for a required mart column."""
    wines = source.read(WINES)
    rated = select_rated_wines(wines, compute_mean_ratings(source.read(RATINGS)))
    null_fk_wines = wines.filter(isnull("regionid") | isnull("wineryid"))
    candidates = {
        "wines": (rated, "WineID"),
        "regions": (with_mart_names(wines, "wine"), "WineID"),
        "joined": (
            with_mart_names(
                get_paired_wines(null_fk_wines, source.read(PICTURES)), "wine"
            ),
            "WineID",
        ),
        "wineries": (with_mart_names(source.read(WINERIES), "wineries"), "WineryID"),
    }
    missing = {
        MART[name].name: find_missing_values(df, MART[name], key)
        for name, (df, key) in candidates.items()
    }
    return union_with_source(missing, "table_name")


def find_overlong_submissions(source: TableSource) -> DataFrame:
    """Find submitted strings that exceed their column's maximum length."""
    incoming_specs = [spec.incoming for spec in SUBMITTED_TABLES]
    violations = {
        spec.name: find_length_violations(source.read(spec), spec)
        for spec in incoming_specs
    }
    return union_with_source(violations, "table_name").distinct()


def find_invalid_lists(
    wines: DataFrame, key: str, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Return one row per wine and null or malformed list column, including the raw text."""
    unpivoted = wines.unpivot(
        col(key).alias("row_key"), list(columns), "column_name", "list_text"
    )
    validated = unpivoted.select(
        "row_key",
        "column_name",
        list_problem("list_text").alias("problem"),
        "list_text",
    )
    return filter_not_null(validated, "problem")


def find_invalid_source_lists(source: TableSource) -> DataFrame:
    """Run ``find_invalid_lists`` on both stored and submitted wines."""
    violations = {
        WINES.name: find_invalid_lists(source.read(WINES), "wineid"),
        WINES.incoming.name: find_invalid_lists(
            source.read(WINES.incoming), "arrivalid"
        ).distinct(),
    }
    return union_with_source(violations, "table_name")


def find_hidden_wines(
    wines: DataFrame, scores: DataFrame, pictures: DataFrame
) -> DataFrame:
    """Find wines that never appear on the dashboard, with a flag for each reason."""
    flagged = (
        with_pairings(wines, pictures)
        .select(
            "wineid",
            (size("pairings") == 0).alias("unpaired"),
            greatest(*map(isnull, REQUIRED_DISPLAY_COLUMNS)).alias("incomplete"),
            size(distinct_items("harmonize")).cast("long").alias("label_count"),
        )
        .join(scores, "wineid", "left")
        .fillna({"rating_count": 0})
        .withColumn("unrated", col("rating_count") == 0)
    )
    hidden = flagged.filter(col("unrated") | col("unpaired") | col("incomplete"))
    return hidden.select(
        "wineid", "unrated", "unpaired", "incomplete", "rating_count", "label_count"
    )


def _normalize_label(label_column: str) -> Column:
    return translate(lower(label_column), " ", "").alias("spelling")


def find_labels_without_pictures(wines: DataFrame, pictures: DataFrame) -> DataFrame:
    """Find food labels with no picture, count the affected rows and wines, and suggest a likely match."""
    wine_labels = with_pairings(wines.select("wineid", "harmonize"), pictures).select(
        "wineid",
        (size("pairings") == 0).alias("stranded"),
        F.filter(
            parse_list("harmonize"), lambda label: ~array_contains("pairings", label)
        ).alias("lost"),
    )
    unmatched = filter_not_null(
        wine_labels.select(
            "wineid", "stranded", explode_outer("lost").alias("pairing")
        ),
        "pairing",
    )
    impact = (
        unmatched.groupBy("pairing", "wineid", "stranded")
        .count()
        .groupBy("pairing")
        .agg(
            F.sum("count").alias("lost_rows"),
            count("*").alias("wine_count"),
            count_if("stranded").alias("stranded_wines"),
        )
    )
    suggestions = pictures.groupBy(_normalize_label("snacks")).agg(
        F.min("snacks").alias("suggestion")
    )
    return (
        impact.select("*", _normalize_label("pairing"))
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def find_region_name_conflicts(wines: DataFrame) -> DataFrame:
    """List the names of region IDs that have more than one, marking the most frequent as ``preferred``."""
    region_wines = filter_not_null(wines, "regionid", "regionname")
    name_counts = region_wines.groupBy("regionid", "regionname").agg(
        count("*").alias("wine_count")
    )
    most_common_name = min_by("regionname", struct(-col("wine_count"), "regionname"))
    regions = name_counts.groupBy("regionid").agg(
        count("*").alias("name_count"), most_common_name.alias("usual")
    )
    conflicts = skew_join(
        name_counts,
        regions.filter(col("name_count") > 1),
        "regionid",
        keys_from=region_wines,
    )
    return conflicts.withColumn("preferred", col("regionname") == col("usual")).drop(
        "usual"
    )


def find_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Find ratings duplicated under a higher ID, which are double-counted in scores.

    Rows missing a user or date are not reported, since identical rows could then be independent ratings.
    """
    return find_duplicate_rows(
        filter_not_null(ratings, "userid", "date"), "ratingid", RATINGS.columns[1:]
    )


def find_duplicate_wines(wines: DataFrame) -> DataFrame:
    """Find wines duplicated under a higher ID within a winery, which splits their ratings."""
    natural_key = ["wineryid", "winename", "type", "regionid", "grapes"]
    return find_duplicate_rows(
        filter_not_null(wines, "wineryid", "winename"), "wineid", natural_key
    )
